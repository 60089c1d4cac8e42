"""End-to-end pipelines from raw files to written reports. Each query returns the summary table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstlook.jobs import reports
from firstlook.sources.archive import unpack_to_scratch
from firstlook.sources.schemas import EXPORT_DATE
from firstlook.storage.scratch import new_scratch_folder


def listings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the rental files: size, nulls, means, room types, boroughs and priciest areas."""
    files = unpack_to_scratch(spark, data_dir, "listing_files")
    return reports.listings_report(
        spark, files, new_scratch_folder(spark, "report")
    ).read("report")


def crime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on every area's crime file: completeness, recovery rate and extreme months."""
    files = unpack_to_scratch(spark, data_dir, "crime_files")
    return reports.crime_report(spark, files, new_scratch_folder(spark, "report")).read(
        "report"
    )


def epidemic_report(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Report on the epidemic export: worst-hit locations, world totals, outliers and onsets."""
    files = unpack_to_scratch(spark, data_dir, "epidemic_files")
    output = reports.epidemic_report(
        spark, files, new_scratch_folder(spark, "report"), day
    )
    return output.read("report")


def share_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each share price file: coverage, return, volatility, worst day and max drawdown."""
    files = unpack_to_scratch(spark, data_dir, "share_price_files")
    return reports.share_price_report(
        spark, files, new_scratch_folder(spark, "report")
    ).read("report")
