"""Data quality checks on feeds and layers: missing values, duplicates, anomalies and data loss."""
