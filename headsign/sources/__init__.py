"""Data sources and sinks: landed responses, Parquet tables and relational databases."""
