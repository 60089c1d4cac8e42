"""Queries that span multiple tables."""
