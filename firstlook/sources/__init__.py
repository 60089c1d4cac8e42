"""Declared schemas and readers for Parquet tables and folders or archives of CSV files."""
