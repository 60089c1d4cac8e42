"""Profiling and summary statistics for the three source tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firstlook.concurrency import map_concurrently
from firstlook.operators import profile, summary
from firstlook.operators.reshape import union_labelled
from firstlook.sources.tables import read_table

TABLES = ("listings", "crime_months", "epidemic_days")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows and columns."""
    return _apply_to_tables(spark, data_dir, profile.table_shape)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table: its shape, its schema, and its columns ranked by missing values."""
    return _apply_to_tables(spark, data_dir, profile.table_profile)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column: count, mean, dispersion, min, max and exact quartiles."""
    return _apply_to_tables(spark, data_dir, summary.describe_numeric)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are missing together in the listings and crime tables."""
    return _apply_to_tables(
        spark, data_dir, profile.missing_patterns, ["listings", "crime_months"]
    )


def _apply_to_tables(
    spark: SparkSession,
    data_dir: str,
    operator: Callable[[DataFrame], DataFrame],
    table_names: Sequence[str] = TABLES,
) -> DataFrame:
    results = map_concurrently(
        spark, lambda name: operator(read_table(spark, data_dir, name)), table_names
    )
    return union_labelled(dict(zip(table_names, results)), "table_name")
