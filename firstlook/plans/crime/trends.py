"""Monthly and yearly trends in the crime counts."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import crime
from firstlook.jobs.predictions import publish_predictions
from firstlook.models.forecast import backtest_homicides
from firstlook.operators import charts
from firstlook.sources.schemas import TRANSIT_ROBBERIES
from firstlook.sources.tables import read_table
from firstlook.storage.scratch import new_scratch_folder


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly time series of public transport robberies for each area."""
    months = read_table(spark, data_dir, "crime_months")
    return charts.line_series(months, TRANSIT_ROBBERIES, ["vano", "mes"], ["area_id"])


def crime_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in homicides and vehicle recovery rate per area."""
    return crime.compute_yearly_trend(read_table(spark, data_dir, "crime_months"))


def crime_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's share of the annual total for every offence."""
    return crime.compute_seasonality(read_table(spark, data_dir, "crime_months"))


def crime_unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each area's homicide counts into yearly and seasonal effects and a residual."""
    return crime.compute_monthly_residuals(read_table(spark, data_dir, "crime_months"))


def crime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each area's homicide forecast on the last twelve months."""
    scored = backtest_homicides(read_table(spark, data_dir, "crime_months"))
    return publish_predictions(scored, new_scratch_folder(spark, "forecast")).read(
        "predictions"
    )
