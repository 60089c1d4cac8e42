"""Outlier detection, cleaning and consistency checks for the epidemic panel."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import epidemic
from firstlook.jobs.cleaning import clean_panel
from firstlook.operators import cleaning, groups, outliers
from firstlook.sources.schemas import EPIDEMIC_KEY, EPIDEMIC_MEASURES, WORLD
from firstlook.sources.tables import read_table
from firstlook.storage.scratch import new_scratch_folder


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and IQR outlier fences of daily deaths across the whole panel."""
    fences = outliers.iqr_fences(
        read_table(spark, data_dir, "epidemic_days"), ["new_deaths"]
    )
    return fences.select("n", "q1", "q3", "iqr", "lower_fence", "upper_fence")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily deaths per location."""
    panel = read_table(spark, data_dir, "epidemic_days")
    stats = outliers.box_stats(panel, ["new_deaths"], ["location"])
    return stats.drop("column_name", "n_rows", "mean", "iqr", "fenced_mean")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose daily deaths fall outside the panel-wide IQR fences."""
    panel = read_table(spark, data_dir, "epidemic_days")
    return outliers.box_outliers(panel, "new_deaths").selectExpr(
        *EPIDEMIC_KEY,
        "new_deaths",
        "side",
        "if(side = 'low', lower_fence, upper_fence) AS fence"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's rows before and after dropping negative daily deaths."""
    panel = read_table(spark, data_dir, "epidemic_days")
    return cleaning.cleaning_audit(panel, epidemic.IS_NEGATIVE_CORRECTION)


def epidemic_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel without negative daily deaths, and audit its outliers before and after."""
    panel = read_table(spark, data_dir, "epidemic_days")
    return clean_panel(panel, new_scratch_folder(spark, "cleaned")).read("audit")


def epidemic_cumulative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a cumulative total decreases or does not match the daily count."""
    return epidemic.audit_cumulative_totals(
        read_table(spark, data_dir, "epidemic_days")
    )


def world_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published world total with the sum across locations for each date."""
    return epidemic.reconcile_world_totals(read_table(spark, data_dir, "epidemic_days"))


def total_row_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the world total recomputed for each date."""
    panel = read_table(spark, data_dir, "epidemic_days")
    return groups.total_row_rollup(panel, "location", "date", EPIDEMIC_MEASURES, WORLD)
