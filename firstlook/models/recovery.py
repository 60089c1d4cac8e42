"""Estimate monthly vehicle recoveries from the same month's vehicle thefts and robberies.

A recovery rate is fitted per area and shrunk towards the global rate for areas with little
history. Months with missing counts fall back to the next best predictor, and finally to the area's
mean.
"""

from pyspark.sql import DataFrame

from firstlook.functions.sql import literal
from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.sources.schemas import (
    CRIME_KEY,
    VEHICLES_RECOVERED,
    VEHICLES_ROBBED,
    VEHICLES_STOLEN,
)
from firstlook.storage.scratch import checkpoint_and_measure

# Predictors in priority order. Recoveries are assumed to be proportional to each.
PREDICTORS = {
    "taken": f"double({VEHICLES_ROBBED}) + {VEHICLES_STOLEN}",
    "robbed": f"double({VEHICLES_ROBBED})",
    "stolen": f"double({VEHICLES_STOLEN})",
    "month": "1D",
}

# Smoothing prior: a pseudo-count of recoveries at the global rate, added to every area.
PRIOR_RECOVERIES = 20


def impute_recoveries(
    monthly_df: DataFrame, held_out: str = "(vano + mes) % 5 = 0"
) -> DataFrame:
    """Return ``observed``, ``held_out``, ``estimate`` and ``filled`` for each monthly record.

    The model is trained on observed months for which ``held_out`` is false. Errors are absolute;
    the baseline always predicts the training mean.
    """
    features_df = monthly_df.selectExpr(
        *CRIME_KEY,
        f"{VEHICLES_RECOVERED} AS observed",
        f"{VEHICLES_RECOVERED} IS NOT NULL AND ({held_out}) AS held_out",
        *(f"{predictor} AS {name}" for name, predictor in PREDICTORS.items()),
    )
    sum_exprs = {}
    for name in PREDICTORS:
        sum_exprs[f"{name}_in"] = name
        sum_exprs[f"{name}_out"] = f"if({name} IS NULL, NULL, double(observed))"
    area_totals_df, global_rates = checkpoint_and_measure(
        aggregate(
            features_df.filter("observed IS NOT NULL AND NOT held_out"),
            ["area_id"],
            *(f"sum({expr}) AS {name}" for name, expr in sum_exprs.items()),
        ),
        **{name: f"try_divide(sum({name}_out), sum({name}_in))" for name in PREDICTORS},
    )
    estimate_exprs = ", ".join(
        f"{name} * {_smoothed_rate_expr(name, global_rates[name])}"
        for name in PREDICTORS
    )
    training_mean = f"double({literal(global_rates['month'])})"
    return (
        join_group_stats(features_df, area_totals_df, ["area_id"], "left")
        .selectExpr(
            *CRIME_KEY, "observed", "held_out", f"coalesce({estimate_exprs}) AS raw"
        )
        .selectExpr("* EXCEPT (raw)", "if(raw < 0, 0, raw) AS estimate")
        .selectExpr(
            "*",
            "coalesce(double(observed), estimate) AS filled",
            "if(held_out, abs(estimate - observed), NULL) AS error",
            f"if(held_out, abs({training_mean} - observed), NULL) AS baseline_error",
        )
    )


def _smoothed_rate_expr(name: str, global_rate: float | None) -> str:
    if not global_rate:
        return f"double({literal(global_rate)})"
    return (
        f"try_divide(coalesce({name}_out, 0) + {PRIOR_RECOVERIES}, "
        f"coalesce({name}_in, 0) + {literal(PRIOR_RECOVERIES / global_rate)})"
    )
