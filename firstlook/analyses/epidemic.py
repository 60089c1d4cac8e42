"""Rankings, totals and audits of the epidemic panel, which has one row per location and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstlook.functions.sql import CUMULATIVE_FRAME, Descending, literal, over
from firstlook.operators.charts import histogram
from firstlook.operators.ordering import head_rows
from firstlook.operators.outliers import box_stats
from firstlook.operators.reshape import aggregate, nan_to_null, unpivot
from firstlook.operators.rows import drop_where
from firstlook.operators.scalars import days_between
from firstlook.operators.series import first_occurrence
from firstlook.operators.skew import join_group_stats
from firstlook.operators.summary import column_statistics
from firstlook.sources.schemas import EPIDEMIC_KEY, EPIDEMIC_MEASURES, WORLD
from firstlook.storage.scratch import checkpoint

IS_WORLD = f"location = {literal(WORLD)}"

# A negative daily count is the publisher's correction of earlier days, not an observation.
IS_NEGATIVE_CORRECTION = "new_deaths < 0"

# Daily deaths before and after cleaning.
DEATH_COLUMNS = ("new_deaths", "new_deaths_clean")


def exclude_world_totals(panel: DataFrame) -> DataFrame:
    """Filter out the publisher's world totals, leaving the detail rows."""
    return panel.filter(f"NOT {IS_WORLD}")


def cleaned(panel: DataFrame) -> DataFrame:
    """Drop rows with negative daily deaths."""
    return drop_where(panel, IS_NEGATIVE_CORRECTION)


def compute_panel_statistics(panel: DataFrame) -> DataFrame:
    """Compute statistics for all measures, including daily deaths before and after cleaning."""
    return column_statistics(_with_clean_deaths(panel))


def summarize_cleaning_impact(
    panel: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Return row counts and box plot statistics of daily deaths 'before' and 'after' cleaning."""
    death_stats = box_stats(
        _with_clean_deaths(panel), DEATH_COLUMNS, statistics=statistics
    )
    # Cleaning keeps rows with missing values, so both stages use the pre-cleaning missing count.
    return death_stats.selectExpr(
        "*", "min(n_rows - n) OVER () AS n_missing"
    ).selectExpr(
        "if(column_name = 'new_deaths', 'before', 'after') AS stage",
        "n + n_missing AS n_rows",
        "n_missing",
        "* EXCEPT (column_name, n_rows, n_missing, n, mean, fenced_mean)",
    )


def compute_death_histograms(
    panel: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute histograms of daily deaths before and after cleaning."""
    return histogram(_with_clean_deaths(panel), DEATH_COLUMNS, statistics=statistics)


def find_onset_dates(panel: DataFrame) -> DataFrame:
    """Find each location's first case date, first death date and the days between them."""
    onset_dates = first_occurrence(
        panel,
        ["location"],
        "date",
        {"new_cases": "first_case_date", "new_deaths": "first_death_date"},
    ).withColumnRenamed("n_rows", "n_days")
    return days_between(onset_dates, "first_case_date", "first_death_date", "lag_days")


def rank_locations_daily(
    panel: DataFrame,
    measures: Sequence[str] = ("total_cases", "total_deaths"),
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` locations per date and measure, with their previous-day rank.

    To avoid a full sort per date, the previous rank is computed by counting the locations that
    ranked higher. Each row is compared with at most ``k`` top locations.
    """
    group_cols = ["date", "measure"]
    unpivoted = unpivot(
        exclude_world_totals(panel), EPIDEMIC_KEY, measures, "measure"
    ).filter("value IS NOT NULL")
    top_locations = checkpoint(
        head_rows(unpivoted, [Descending("value"), "location"], k, group_cols, first=1)
    )
    previous_day = unpivoted.selectExpr("* EXCEPT (date)", "date_add(date, 1) AS date")
    join_keys = [*group_cols, "location"]
    previous_values = join_group_stats(
        previous_day, top_locations.select(*join_keys), join_keys
    ).selectExpr(*group_cols, "location AS leader", "value AS leader_value")
    ranked_at_or_above = join_group_stats(
        previous_day, previous_values, group_cols
    ).filter("value > leader_value OR (value = leader_value AND location <= leader)")
    previous_ranks = aggregate(
        ranked_at_or_above, [*group_cols, "leader"], "count(*) AS previous_position"
    )
    return top_locations.join(
        previous_ranks.withColumnRenamed("leader", "location"), join_keys, "left"
    ).select(*group_cols, "position", "location", "value", "previous_position")


def reconcile_world_totals(panel: DataFrame) -> DataFrame:
    """Compare the publisher's world total with the sum across locations, per date and measure."""
    comparisons = ", ".join(
        f"""struct({literal(measure)} AS measure,
                   max(if({IS_WORLD}, {measure}, NULL)) AS stated,
                   coalesce(sum(if({IS_WORLD}, NULL, {measure})), 0) AS summed,
                   count(if({IS_WORLD}, NULL, {measure})) AS n_reporting)"""
        for measure in EPIDEMIC_MEASURES
    )
    return (
        aggregate(nan_to_null(panel), ["date"], f"array({comparisons}) AS comparisons")
        .selectExpr("date", "inline_outer(comparisons)")
        .selectExpr("*", "stated - summed AS difference")
    )


def audit_cumulative_totals(panel: DataFrame) -> DataFrame:
    """Find days where a cumulative total decreases or its change differs from the daily count."""
    window = over(["location"], ["date"])
    measures = ("cases", "deaths")
    is_consecutive = f"lag(date) {window} = date_sub(date, 1)"
    stack_args = ", ".join(
        f"'{name}', previous_{name}, total_{name}, new_{name}" for name in measures
    )
    return (
        nan_to_null(panel)
        .selectExpr(
            "*",
            *(
                f"if({is_consecutive}, lag(total_{name}) {window}, NULL) AS previous_{name}"
                for name in measures
            ),
        )
        .selectExpr(
            *EPIDEMIC_KEY,
            f"stack(2, {stack_args}) AS (measure, previous_total, total, daily)",
        )
        .selectExpr(
            "*",
            "total - previous_total - daily AS difference",
            "total < previous_total AS fell",
        )
        .filter("fell OR difference != 0")
    )


def forward_fill_dates(panel: DataFrame) -> DataFrame:
    """Fill each location's missing dates through the panel's last date, forward-filling totals.

    ``reported`` flags the original rows. The ``*_age_days`` columns give the number of days since
    each total was last reported.
    """
    cumulative_window = over(["location"], ["date"], CUMULATIVE_FRAME)
    fill_exprs, output_exprs = [], []
    for measure in ("cases", "deaths"):
        fill_exprs += [
            f"last(total_{measure}, TRUE) {cumulative_window} AS total_{measure}",
            f"max(if(total_{measure} IS NULL, NULL, date)) {cumulative_window} AS {measure}_date",
        ]
        output_exprs += [
            f"total_{measure}",
            f"datediff(date, {measure}_date) + later AS {measure}_age_days",
        ]
    intervals = nan_to_null(panel).selectExpr(
        *EPIDEMIC_KEY,
        f"date_sub(lead(date) {over(['location'], ['date'])}, 1) AS until",
        *fill_exprs,
    )
    days_to_fill = "datediff(coalesce(until, last_date), date)"
    return (
        intervals.withColumn("last_date", panel.selectExpr("max(date)").scalar())
        .selectExpr("*", f"explode(sequence(0L, {days_to_fill})) AS later")
        .selectExpr(
            "location",
            "date_add(date, int(later)) AS date",
            "later = 0 AS reported",
            *output_exprs,
        )
    )


def _with_clean_deaths(panel: DataFrame) -> DataFrame:
    """Add ``new_deaths_clean`` so raw and cleaned deaths share the same table scans."""
    clean_deaths_expr = (
        f"if({IS_NEGATIVE_CORRECTION}, NULL, new_deaths) AS new_deaths_clean"
    )
    return panel.selectExpr("*", clean_deaths_expr)
