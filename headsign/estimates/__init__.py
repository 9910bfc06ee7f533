"""Probabilistic sketches with known error bounds, and models trained on historical data."""
