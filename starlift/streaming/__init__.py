"""Structured Streaming jobs that update the staging tables, star schema and live reports."""
