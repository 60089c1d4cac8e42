"""Epidemic growth metrics per location. Assumes at most one row per location and day."""

from pyspark.sql import DataFrame

from firstlook.functions.arithmetic import pearson
from firstlook.functions.sql import literal, over
from firstlook.operators.reshape import aggregate, nan_to_null
from firstlook.session import SHUFFLE_PARTITIONS_KEY
from firstlook.sources.schemas import EPIDEMIC_KEY

DAILY_COUNTS = ("new_cases", "new_deaths")

# Floating-point tolerance for comparing slopes and correlations.
_EPSILON = literal(1e-9)


def compute_weekly_growth(panel: DataFrame) -> DataFrame:
    """Compute the week-over-week ratio of each daily count's 7-day rolling mean.

    Missing days, missing values and negative corrections are ignored.
    """
    week_window = over(
        ["location"], ["day"], "RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    prior_week_window = over(
        ["location"], ["day"], "RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING"
    )
    metric_structs = ", ".join(
        f"""struct({literal(measure)} AS measure,
                   count({measure}) {week_window} AS n_days,
                   avg({measure}) {week_window} AS week_mean,
                   avg({measure}) {prior_week_window} AS prior_mean)"""
        for measure in DAILY_COUNTS
    )
    return (
        _prepare_daily_counts(panel)
        .selectExpr(*EPIDEMIC_KEY, f"array({metric_structs}) AS figures")
        .selectExpr(*EPIDEMIC_KEY, "inline_outer(figures)")
        .selectExpr("*", "try_divide(week_mean, prior_mean) AS growth")
    )


def compute_doubling_time(panel: DataFrame) -> DataFrame:
    """Compute the slope of log2(total cases) and the doubling time per location and month."""
    observations = (
        nan_to_null(panel)
        .filter("total_cases > 0")
        .selectExpr(
            "location", "trunc(date, 'month') AS month_start", "date", "total_cases"
        )
    )
    slope = "regr_slope(log2(total_cases), dayofmonth(date))"
    return aggregate(
        observations,
        ["location", "month_start"],
        "count(*) AS n_days",
        f"if(abs({slope}) < {_EPSILON}, 0, {slope}) AS slope",
    ).selectExpr("*", "if(slope > 0, try_divide(1, slope), NULL) AS doubling_days")


def estimate_case_death_lag(
    panel: DataFrame, max_lag: int = 28, min_pairs: int = 14
) -> DataFrame:
    """Find the lag in days that maximizes the correlation of daily cases and deaths per location.

    A lag requires at least ``min_pairs`` paired observations. Ties go to the smallest lag.
    """
    lookahead_window = over(
        ["location"], ["day"], f"RANGE BETWEEN CURRENT ROW AND {max_lag} FOLLOWING"
    )
    death_struct = (
        "if(new_deaths IS NULL, NULL, struct(day AS death_day, new_deaths AS deaths))"
    )
    pairs = (
        _prepare_daily_counts(panel)
        .selectExpr(
            "location",
            "day",
            "new_cases",
            f"collect_list({death_struct}) {lookahead_window} AS later",
        )
        .selectExpr("*", "inline_outer(if(new_cases IS NULL, NULL, later))")
        .selectExpr(
            "location", "bigint(death_day - day) AS lag_days", "new_cases", "deaths"
        )
    )
    correlations = aggregate(
        pairs,
        ["location", "lag_days"],
        "count(deaths) AS n_pairs",
        f"if(count(deaths) >= {min_pairs}, {pearson('new_cases', 'deaths')}, NULL) AS r",
    )
    flagged = correlations.selectExpr(
        "*", f"r >= max(r) {over(['location'])} - {_EPSILON} AS is_best"
    )
    best_lag_expr = "min(if(is_best, struct(lag_days, n_pairs, r), NULL)) AS best"
    return aggregate(flagged, ["location"], best_lag_expr).select("location", "best.*")


def _prepare_daily_counts(panel: DataFrame) -> DataFrame:
    """Select the daily counts with an epoch day column, replacing negative corrections with null.

    Downstream work is compute-heavy relative to the data size. An explicit partition count stops
    adaptive query execution (AQE) from coalescing the small partitions.
    """
    num_partitions = int(panel.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    counts = nan_to_null(panel).selectExpr(
        *EPIDEMIC_KEY,
        "unix_date(date) AS day",
        *(
            f"if({measure} >= 0, {measure}, NULL) AS {measure}"
            for measure in DAILY_COUNTS
        ),
    )
    return counts.repartition(num_partitions, "location")
