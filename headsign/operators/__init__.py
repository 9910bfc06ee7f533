"""Generic DataFrame operators with no transport-specific logic."""
