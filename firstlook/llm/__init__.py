"""Prepare training data for language models: extract, filter, deduplicate, encode and pack.

Operators take and return DataFrames. Nothing else in the library depends on this package.
"""
