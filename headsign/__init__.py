"""Load polled public-transport feeds into bronze, silver and gold tables, and analyse them."""

__version__ = "0.2.0"
