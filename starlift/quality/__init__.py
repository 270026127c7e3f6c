"""Data quality checks and profiling for the feeds and the stored star schema."""
