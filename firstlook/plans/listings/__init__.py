"""Queries over the rental listings."""
