"""Test helpers: row comparison, synthetic data and a row-by-row reference implementation."""
