"""Validation rules, tables and loaders for the star schema."""
