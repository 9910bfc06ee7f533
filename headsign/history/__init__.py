"""Change history for lines and stops, which the overwritten dimension tables don't retain."""
