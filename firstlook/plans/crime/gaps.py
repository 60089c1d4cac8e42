"""Profiling and handling of missing values in the crime counts."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses.crime import find_missing_periods
from firstlook.jobs.cleaning import prune_columns
from firstlook.jobs.predictions import publish_predictions
from firstlook.models.recovery import impute_recoveries
from firstlook.operators import profile
from firstlook.operators.cleaning import compare_imputations
from firstlook.sources.schemas import CRIME_KEY, VEHICLE_COUNTS
from firstlook.sources.tables import read_table
from firstlook.storage.scratch import new_scratch_folder


def null_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crime table's columns with and without missing values."""
    return profile.count_columns_with_nulls(read_table(spark, data_dir, "crime_months"))


def crime_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing months, to distinguish late-starting series from outages."""
    return find_missing_periods(read_table(spark, data_dir, "crime_months"))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crime table without its sparse columns and return each keep/drop decision."""
    months = read_table(spark, data_dir, "crime_months")
    return prune_columns(months, new_scratch_folder(spark, "pruned")).read("decisions")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median imputation of the missing vehicle counts."""
    return compare_imputations(
        read_table(spark, data_dir, "crime_months"), CRIME_KEY, VEHICLE_COUNTS
    )


def learned_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vehicle recoveries from the same month's vehicle thefts and robberies."""
    scored = impute_recoveries(read_table(spark, data_dir, "crime_months"))
    return publish_predictions(scored, new_scratch_folder(spark, "recoveries")).read(
        "predictions"
    )
