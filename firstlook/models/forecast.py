"""Forecast monthly homicides from each area's recent level and seasonality.

Counts are log-transformed to dampen spikes. A calendar month's seasonal effect is its mean
deviation from the area's mean. The level is an exponentially weighted mean of the seasonally
adjusted series.
"""

from pyspark.sql import DataFrame

from firstlook.functions.sql import literal, over
from firstlook.operators.reshape import aggregate
from firstlook.sources.schemas import CRIME_KEY, HOMICIDES
from firstlook.storage.scratch import checkpoint_and_measure

# Half-life of an observation's weight in the level estimate.
HALF_LIFE_MONTHS = 4

# Shrinkage strength: with this many years of history, a seasonal effect is shrunk by half.
PRIOR_YEARS = 4


def backtest_homicides(monthly_df: DataFrame) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``forecast`` for each row in the table's last 12 months.

    The model is trained on earlier months only. Errors are absolute; the seasonal naive baseline
    is the count from 12 months earlier. Areas without history use the mean level of the others.
    """
    df = monthly_df.selectExpr(
        *CRIME_KEY, f"{HOMICIDES} AS actual", "vano * 12 + mes AS month"
    )
    [[last_month]] = df.selectExpr("coalesce(max(month), 0)").collect()
    cutoff = last_month - 12
    area_params_df, metrics = checkpoint_and_measure(
        _fit_level_and_seasonality(
            df.filter(f"month <= {cutoff} AND actual >= 0"), cutoff
        ),
        level="coalesce(avg(level), 0)",
    )
    baseline_df = _filter_next_twelve_months(df, after=cutoff - 12).selectExpr(
        "area_id", "month + 12 AS month", "actual AS baseline"
    )
    log_forecast_expr = (
        f"coalesce(level, {literal(metrics['level'])}) + coalesce(season[mes], 0)"
    )
    forecast_expr = f"greatest(expm1({log_forecast_expr}), 0) AS forecast"
    return (
        _filter_next_twelve_months(df, after=cutoff)
        .join(baseline_df, ["area_id", "month"], "left")
        .join(area_params_df, "area_id", "left")
        .selectExpr(*CRIME_KEY, "actual", "baseline", forecast_expr)
        .selectExpr(
            "*",
            "if(baseline IS NULL, NULL, abs(forecast - actual)) AS error",
            "abs(double(baseline) - actual) AS baseline_error",
        )
    )


def _filter_next_twelve_months(df: DataFrame, after: int) -> DataFrame:
    """Keep the 12 months following ``after``. The redundant year predicate enables pushdown."""
    return df.filter(
        f"vano >= {after // 12} AND month > {after} AND month <= {after + 12}"
    )


def _fit_level_and_seasonality(history_df: DataFrame, cutoff: int) -> DataFrame:
    """Fit each area's ``level`` and ``season``, a map from calendar month to seasonal effect."""
    month_stats_df = aggregate(
        history_df.selectExpr(
            "area_id",
            "mes",
            "log1p(actual) AS value",
            f"pow(0.5, ({cutoff} - month) / {HALF_LIFE_MONTHS}) AS weight",
        ),
        ["area_id", "mes"],
        "count(*) AS n",
        "sum(value) AS total",
        "sum(weight) AS weight",
        "sum(weight * value) AS weighted_total",
    )
    area_window = over(["area_id"])
    mean_expr = f"sum(total) {area_window} / sum(n) {area_window}"
    level_expr = "try_divide(sum(weighted_total - weight * effect), sum(weight))"
    return aggregate(
        month_stats_df.selectExpr(
            "*", f"(total - n * {mean_expr}) / (n + {PRIOR_YEARS}) AS effect"
        ),
        ["area_id"],
        f"coalesce({level_expr}, sum(total) / sum(n)) AS level",
        "map_from_entries(collect_list(struct(mes, effect))) AS season",
    )
