"""Reusable DataFrame transformations for loads, merges and data quality checks."""
