"""Queries over the raw CSV files."""
