"""Filtering, ranking and indexing the rows of the epidemic panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import epidemic
from firstlook.analyses.growth import DAILY_COUNTS
from firstlook.analyses.revisions import filter_valid_updates
from firstlook.functions.sql import literal
from firstlook.operators import ordering, rows
from firstlook.operators.reshape import unpivot
from firstlook.sources.schemas import EPIDEMIC_KEY, EXPORT_DATE
from firstlook.sources.tables import read_table


def filter_on_date(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return the panel rows for the given date."""
    return rows.filter_on_date(
        read_table(spark, data_dir, "epidemic_days"), "date", day
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows for the most recent date."""
    return rows.latest_snapshot(read_table(spark, data_dir, "epidemic_days"), "date")


def filter_project(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Look up the published worldwide case counts for the given date."""
    return rows.filter_project(
        read_table(spark, data_dir, "epidemic_days"),
        [f"date = {literal(day)}", epidemic.IS_WORLD],
        ["iso_code", "location", "total_cases", "new_cases"],
    )


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose daily death count is non-zero or null."""
    panel = read_table(spark, data_dir, "epidemic_days").select(
        *EPIDEMIC_KEY, *DAILY_COUNTS
    )
    return rows.filter_not_equal(panel, "new_deaths", 0)


def drop_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel without the rows whose daily deaths are negative."""
    return epidemic.cleaned(read_table(spark, data_dir, "epidemic_days"))


def drop_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the panel rows whose key matches any valid withdrawal in the update feed."""
    withdrawals = filter_valid_updates(
        read_table(spark, data_dir, "epidemic_updates").filter("withdrawn")
    )
    panel = read_table(spark, data_dir, "epidemic_days")
    return rows.drop_by_keys(panel, withdrawals, EPIDEMIC_KEY)


def top_k(spark: SparkSession, data_dir: str, day: date = EXPORT_DATE) -> DataFrame:
    """Return the top six rows by total cases for the given date, including the world total."""
    return ordering.top_k(
        filter_on_date(spark, data_dir, day), "total_cases", 6, ["location"]
    )


def rank_slice(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return ranks 1 to 5 by total deaths for the given date, skipping the world total at rank 0."""
    deaths = filter_on_date(spark, data_dir, day).select("location", "total_deaths")
    return ordering.rank_slice(deaths, "total_deaths", 1, 6, ["location"])


def smallest_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's day with the smallest non-zero count, separately for cases and deaths."""
    panel = read_table(spark, data_dir, "epidemic_days")
    counts = unpivot(panel, EPIDEMIC_KEY, DAILY_COUNTS, "measure")
    min_counts = rows.smallest_nonzero(
        counts, "value", ["date"], by=["location", "measure"]
    )
    return min_counts.select("location", "measure", "date", "value")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the panel rows, drop those with negative daily deaths, and reindex the rest."""
    panel = read_table(spark, data_dir, "epidemic_days").select(
        *EPIDEMIC_KEY, "new_deaths"
    )
    return ordering.row_index(
        panel, EPIDEMIC_KEY, drop=epidemic.IS_NEGATIVE_CORRECTION
    ).drop("new_deaths")
