"""Totals, rates, extremes and correlations of the crime counts."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses.crime import HEATMAP_COLUMNS, VEHICLE_THEFT_COLUMNS
from firstlook.functions.arithmetic import percentage
from firstlook.operators import charts, ordering, rows, scalars, series, summary
from firstlook.operators.correlation import pairwise_correlation
from firstlook.sources.schemas import (
    CRIME_COUNTS,
    CRIME_KEY,
    HOMICIDES,
    VEHICLE_COUNTS,
    VEHICLES_RECOVERED,
)
from firstlook.sources.tables import read_table


def column_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of the monthly homicide and vehicle counts."""
    months = read_table(spark, data_dir, "crime_months")
    return summary.column_extremes(months, [HOMICIDES, *VEHICLE_COUNTS])


def filtered_sum(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Sum homicides across all areas for the given year."""
    months = read_table(spark, data_dir, "crime_months")
    return summary.filtered_sum(months, HOMICIDES, f"vano = {year}")


def ratio_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall vehicle recovery rate from the means of the three monthly counts."""
    months = read_table(spark, data_dir, "crime_months")
    return summary.ratio_of_means(
        months, VEHICLES_RECOVERED, VEHICLE_THEFT_COLUMNS
    ).toDF("mean_robbed", "mean_stolen", "mean_recovered", "recovery_pct")


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each month's total vehicle thefts, unrecovered vehicles and recovery rate."""
    total_thefts_expr = f"({' + '.join(VEHICLE_THEFT_COLUMNS)})"
    measures = {
        "taken": total_thefts_expr,
        "unrecovered": f"{total_thefts_expr} - {VEHICLES_RECOVERED}",
        "recovery_pct": percentage(VEHICLES_RECOVERED, total_thefts_expr),
    }
    months = read_table(spark, data_dir, "crime_months")
    return scalars.derive_measures(months, measures).select(*CRIME_KEY, *measures)


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly homicides as a percentage of the area's annual total."""
    shares = series.share_of_group(
        _homicides(spark, data_dir), HOMICIDES, ["area_id", "vano"]
    )
    return shares.withColumnRenamed("group_total", "year_total")


def rows_at_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with the minimum and maximum homicide count per area, including ties."""
    extremes = rows.rows_at_extreme(_homicides(spark, data_dir), HOMICIDES, ["area_id"])
    return extremes.select("area_id", "extreme", "vano", "mes", HOMICIDES)


def lookup_by_label(
    spark: SparkSession, data_dir: str, labels: tuple[int, ...] = (48, 293, 4099, 4120)
) -> DataFrame:
    """Look up homicide counts by row index, with rows ordered by area, year and month."""
    return ordering.lookup_by_label(_homicides(spark, data_dir), CRIME_KEY, labels)


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annotated correlation heatmap of the homicide counts, month and year."""
    return charts.heatmap_cells(
        read_table(spark, data_dir, "crime_months"), HEATMAP_COLUMNS
    )


def crime_wide_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all 54 offence counts using pairwise-complete rows."""
    pairs = pairwise_correlation(
        read_table(spark, data_dir, "crime_months"), CRIME_COUNTS
    )
    return pairs.filter("x_pos < y_pos").drop("x_pos", "y_pos")


def _homicides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_months").select(*CRIME_KEY, HOMICIDES)
