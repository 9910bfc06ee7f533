"""Column expressions for keys, missing values, timestamps, text and geometry."""
