"""Queries over the epidemic panel and its update feed."""
