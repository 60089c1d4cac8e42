"""Analyses of monthly crime counts, with one row per police area and month."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.functions.arithmetic import percentage, rounded_percentage
from firstlook.functions.missing import MASK_WIDTH, missing_bitmasks
from firstlook.functions.sql import (
    CUMULATIVE_FRAME,
    Descending,
    item_at,
    over,
    quote,
    quote_all,
)
from firstlook.operators.reshape import aggregate, batch_columns
from firstlook.operators.skew import join_group_stats
from firstlook.operators.summary import PERCENT_DIGITS, MeanRatio
from firstlook.sources.schemas import (
    CRIME_COUNTS,
    CRIME_FILES,
    CRIME_KEY,
    HOMICIDES,
    POLICE_KILLINGS,
    UNINTENTIONAL_HOMICIDES,
    VEHICLES_RECOVERED,
    VEHICLES_ROBBED,
    VEHICLES_STOLEN,
)

# Columns on the axes of the homicide heatmap.
HEATMAP_COLUMNS = (POLICE_KILLINGS, UNINTENTIONAL_HOMICIDES, HOMICIDES, "mes", "vano")

VEHICLE_THEFT_COLUMNS = (VEHICLES_ROBBED, VEHICLES_STOLEN)

_RECOVERY_RATE = MeanRatio(VEHICLES_RECOVERED, VEHICLE_THEFT_COLUMNS)


def compute_yearly_trend(monthly_counts: DataFrame) -> DataFrame:
    """Compute yearly homicides, their year-over-year ratio and vehicle recovery rate per area."""
    yearly_stats = aggregate(
        monthly_counts,
        ["area_id", "vano"],
        "count(*) AS n_months",
        f"coalesce(sum({HOMICIDES}), 0) AS homicides",
        f"avg({HOMICIDES}) AS monthly_mean",
        *_RECOVERY_RATE.aggregates(monthly_counts),
    )
    window = over(["area_id"], ["vano"])
    prior_mean = f"if(lag(vano) {window} = vano - 1, lag(monthly_mean) {window}, NULL)"
    return _RECOVERY_RATE.finish(yearly_stats).selectExpr(
        "area_id",
        "vano",
        "n_months",
        "homicides",
        "monthly_mean",
        f"try_divide(monthly_mean, {prior_mean}) AS vs_prior_year",
        "pct AS recovery_pct",
    )


def compute_seasonality(
    monthly_counts: DataFrame, columns: Sequence[str] = CRIME_COUNTS
) -> DataFrame:
    """Compute each calendar month's share of the annual total per column, across all areas.

    Each column uses only the years in which an area reported all twelve months, so missing values
    do not bias the result.
    """
    year_key = ["area_id", "vano"]
    batches = batch_columns(columns)
    masks = ", ".join(
        f"bit_or({missing_bitmasks(monthly_counts, batch)[0]})" for batch in batches
    )
    full_years = aggregate(
        monthly_counts, year_key, "count(*) AS n", f"array({masks}) AS gaps"
    ).filter("n = 12")
    batch_size = len(batches[0])
    unpivot_expr = (
        f"posexplode(array({', '.join(quote_all(columns))})) AS (place, value)"
    )
    complete_counts = (
        join_group_stats(monthly_counts, full_years, year_key)
        .selectExpr("mes", "gaps", unpivot_expr)
        .filter(f"getbit(gaps[place DIV {batch_size}], place % {batch_size}) = 0")
        .drop("gaps")
    )
    month_column_grid = monthly_counts.sparkSession.range(
        0, 12 * len(columns), 1, 1
    ).selectExpr("id % 12 + 1 AS mes", "int(id DIV 12) AS place", "NULL AS value")
    totals = aggregate(
        complete_counts.unionByName(month_column_grid),
        ["place", "mes"],
        "count(value) AS n_years",
        "coalesce(sum(value), 0) AS total",
    )
    column_total = f"sum(total) {over(['place'])}"
    return totals.selectExpr(
        f"{item_at(columns, 'place')} AS column_name",
        "* EXCEPT (place)",
        f"{percentage('total', column_total)} AS pct",
    )


def find_missing_periods(
    monthly_counts: DataFrame, columns: Sequence[str] = CRIME_COUNTS
) -> DataFrame:
    """Find each maximal run of consecutive months in which an area's row has a missing count.

    ``kind`` describes where the area does have values: nowhere ('never'), only later ('leading'),
    only earlier ('trailing') or on both sides ('inner'). Missing values are compared as bitmasks,
    so only the months that start or end a run are exploded to one row per column.
    """
    partition_cols = ["area_id", "word"]
    window = over(partition_cols, ["month"])
    bitmasks = monthly_counts.selectExpr(
        "area_id",
        "vano * 12 + mes - 1 AS month",
        f"posexplode(array({', '.join(missing_bitmasks(monthly_counts, columns))})) AS (word, gaps)",
    ).repartition("area_id")
    boundaries = bitmasks.selectExpr(
        "*",
        f"gaps & ~if(lag(month) {window} = month - 1, lag(gaps) {window}, 0) AS starts",
        f"gaps & ~if(lead(month) {window} = month + 1, lead(gaps) {window}, 0) AS ends",
        f"bit_or(~gaps) {over(partition_cols, ['month'], CUMULATIVE_FRAME)} AS earlier",
        f"bit_or(~gaps) {over(partition_cols, [Descending('month')], CUMULATIVE_FRAME)} AS later",
    ).filter("(starts | ends) != 0")
    column_boundaries = boundaries.selectExpr(
        "*", f"explode(sequence(0, {MASK_WIDTH - 1})) AS bit"
    ).filter("getbit(starts | ends, bit) = 1")
    next_boundary = f"lead(month) {over([*partition_cols, 'bit'], ['month'])}"
    return (
        column_boundaries.selectExpr(
            "*", f"if(getbit(ends, bit) = 1, month, {next_boundary}) AS last"
        )
        .filter("getbit(starts, bit) = 1")
        .selectExpr(
            "area_id",
            f"{item_at(columns, f'word * {MASK_WIDTH} + bit')} AS column_name",
            f"{_month_start_expr('month')} AS first_month",
            f"{_month_start_expr('last')} AS last_month",
            "last - month + 1 AS n_months",
            """CASE WHEN getbit(earlier | later, bit) = 0 THEN 'never'
                    WHEN getbit(earlier, bit) = 0 THEN 'leading'
                    WHEN getbit(later, bit) = 0 THEN 'trailing'
                    ELSE 'inner' END AS kind""",
        )
    )


def compute_monthly_residuals(
    monthly_counts: DataFrame, column: str = HOMICIDES, iterations: int = 10
) -> DataFrame:
    """Decompose each area's counts into ``expected`` (year and month effects) and ``residual``.

    Applies Tukey's median polish, which is robust to outliers, to each area's year-by-month table.
    An area has at most one row per month, so it fits in a single task.
    """

    def add_residuals(group: pa.Table) -> pa.Table:
        years, months, values = (
            group[name].to_numpy() for name in ("vano", "mes", column)
        )
        return group.append_column(
            "residual", [_median_polish(years, months, values, iterations)]
        )

    value_col = quote(column)
    observations = monthly_counts.select(*CRIME_KEY, value_col).filter(
        f"{value_col} IS NOT NULL"
    )
    schema = observations.selectExpr("*", "0D AS residual").schema.toNullable()
    return (
        observations.groupBy("area_id")
        .applyInArrow(add_residuals, schema)
        .selectExpr(
            *CRIME_KEY, value_col, f"{value_col} - residual AS expected", "residual"
        )
    )


def summarize_crime_files(records: DataFrame) -> DataFrame:
    """Summarize completeness, vehicle recovery and min/max homicide months per crime file.

    ``records`` holds the valid records, each with its file's ``header_size``. A file may repeat a
    month any number of times, so all metrics are computed as aggregates.
    """
    # A column absent from the header is entirely null, so it never counts as complete.
    complete_count = " + ".join(
        f"bigint(count({name}) = count(*))" for name in CRIME_FILES.columns
    )
    file_stats = aggregate(
        records,
        ["file_name", "header_size"],
        "count(*) AS n_rows",
        f"{complete_count} AS complete_columns",
        *_RECOVERY_RATE.aggregates(records),
    )
    summaries = _RECOVERY_RATE.finish(file_stats).selectExpr(
        "file_name",
        "n_rows",
        "header_size - complete_columns AS gappy_columns",
        "complete_columns",
        f"mean_{VEHICLES_ROBBED} AS mean_robbed",
        f"mean_{VEHICLES_STOLEN} AS mean_stolen",
        f"mean_{VEHICLES_RECOVERED} AS mean_recovered",
        "pct AS recovery_pct",
    )
    return summaries.join(_find_min_max_months(records), "file_name", "left")


def _find_min_max_months(records: DataFrame) -> DataFrame:
    """Find each file's min and max homicide months and their share of the annual total."""
    # Compute the max as the min of the negated count, so both break ties by earliest month.
    signs = {"min": 1, "max": -1}
    yearly_stats = aggregate(
        records.filter(f"{HOMICIDES} IS NOT NULL"),
        ["file_name", "vano"],
        f"sum({HOMICIDES}) AS total",
        *(
            f"min(struct({sign} * {HOMICIDES} AS n, mes)) AS {stat}"
            for stat, sign in signs.items()
        ),
    )
    min_max_exprs = (
        f"min(struct({stat}.n, vano, {stat}.mes, total)) AS {stat}" for stat in signs
    )
    columns = []
    for stat, sign in signs.items():
        count = f"{sign} * {stat}.n"
        columns += [
            f"{count} AS {stat}_homicides",
            f"{stat}.vano AS {stat}_year",
            f"{stat}.mes AS {stat}_month",
            f"{stat}.total AS {stat}_year_total",
            f"{rounded_percentage(count, f'{stat}.total', PERCENT_DIGITS)} AS {stat}_pct",
        ]
    return aggregate(yearly_stats, ["file_name"], *min_max_exprs).selectExpr(
        "file_name", *columns
    )


def _month_start_expr(month_index: str) -> str:
    return f"make_date(int(floor({month_index} / 12)), int(pmod({month_index}, 12)) + 1, 1)"


def _median_polish(
    years: np.ndarray, months: np.ndarray, values: np.ndarray, iterations: int
) -> np.ndarray:
    _, row_idx = np.unique(years, return_inverse=True)
    _, col_idx = np.unique(months, return_inverse=True)
    residuals = np.full((row_idx.max() + 1, col_idx.max() + 1), np.nan)
    residuals[row_idx, col_idx] = values
    for _ in range(iterations):
        for view, counts in (
            (residuals, np.bincount(row_idx)),
            (residuals.T, np.bincount(col_idx)),
        ):
            # Missing months are NaN, which sorts last.
            ordered = np.sort(view, axis=1)
            idx = np.arange(len(view))
            view -= ((ordered[idx, (counts - 1) // 2] + ordered[idx, counts // 2]) / 2)[
                :, None
            ]
    return residuals[row_idx, col_idx]
