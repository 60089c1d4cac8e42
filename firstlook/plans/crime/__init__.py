"""Queries over the monthly crime counts."""
