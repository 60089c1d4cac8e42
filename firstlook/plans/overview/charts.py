"""Chart datasets built from multiple tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import epidemic
from firstlook.concurrency import map_concurrently
from firstlook.functions.sql import Descending
from firstlook.operators import charts
from firstlook.operators.groups import group_mean
from firstlook.operators.reshape import union_labelled
from firstlook.operators.rows import filter_on_date
from firstlook.sources.schemas import EXPORT_DATE, HOMICIDES
from firstlook.sources.tables import read_table


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of monthly homicides, and of daily deaths before and after cleaning."""
    homicides = charts.histogram(
        read_table(spark, data_dir, "crime_months"), [HOMICIDES]
    )
    deaths = epidemic.compute_death_histograms(
        read_table(spark, data_dir, "epidemic_days")
    )
    return homicides.unionByName(deaths).withColumnRenamed("column_name", "series")


def bar_series(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Build bar chart series for room types, borough prices, and top locations by deaths."""
    listings = read_table(spark, data_dir, "listings")
    room_counts = group_mean(listings, ["room_type"], [])
    borough_prices = group_mean(listings, ["neighbourhood_group"], ["price"])
    panel = epidemic.exclude_world_totals(read_table(spark, data_dir, "epidemic_days"))
    deaths = filter_on_date(panel, "date", day).filter("total_deaths IS NOT NULL")
    chart_specs = {
        "room_count": (room_counts, "room_type", "n_rows", [Descending("n_rows")]),
        "borough_price": (borough_prices, "neighbourhood_group", "mean_price", []),
        "top_deaths": (
            deaths,
            "location",
            "total_deaths",
            [Descending("total_deaths")],
            5,
        ),
    }
    series = map_concurrently(
        spark, lambda spec: charts.bar_series(*spec), chart_specs.values()
    )
    return union_labelled(dict(zip(chart_specs, series)), "chart")
