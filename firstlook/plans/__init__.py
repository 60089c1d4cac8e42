"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them. It holds
a DuckDB reference query, and the tests compare the two results. Queries that run a job publish its
output to a new scratch folder and return the main table.
"""
