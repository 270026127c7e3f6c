"""Data sources and sinks: drop folders, Parquet tables and relational databases."""
