"""Iteratively remove outliers per group, recomputing the IQR fences until none remain."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.sql import literal, quote, quote_all
from firstlook.operators.outliers import FENCE_FACTOR, iqr_fences
from firstlook.operators.reshape import aggregate, drop_missing, union_all
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint, checkpoint_and_measure

# Groups with at most this many distinct values are processed in a single task.
TASK_VALUES = 500_000

_RESULT_SCHEMA = "rounds bigint, n_before bigint, n_kept bigint, min_value double, max_value double, mean double"


def trim_outliers_iteratively(
    df: DataFrame, column: str, by: Sequence[str], k: float = FENCE_FACTOR
) -> DataFrame:
    """Trim outliers until convergence and return one row of summary statistics per group.

    ``rounds`` counts the iterations that removed at least one value.

    Rows are first aggregated to a count per distinct value. Groups that still have more than
    ``TASK_VALUES`` entries are trimmed in distributed iterations until they converge or fit within
    that limit. All other groups run their remaining iterations in a single task each.
    """
    if not by:
        raise ValueError("name at least one column to group by")
    values = drop_missing(df, [*by, column]).selectExpr(
        *quote_all(by), f"double({quote(column)}) AS value"
    )
    # Removed values are counted under a null value to preserve each group's original row count.
    value_counts = aggregate(values, [*by, "value"], "count(*) AS weight")
    results = []
    for iteration in count():
        value_counts, metrics = checkpoint_and_measure(value_counts, entries="count(*)")
        if metrics["entries"] <= TASK_VALUES:
            break
        large_groups, group_metrics = checkpoint_and_measure(
            aggregate(value_counts, by, "count(*) AS entries").filter(
                f"entries > {TASK_VALUES}"
            ),
            groups="count(*)",
        )
        if not group_metrics["groups"]:
            break
        joined = join_group_stats(value_counts, large_groups, by, "left")
        results.append(
            _trim_groups_locally(joined.filter("entries IS NULL"), by, k, iteration)
        )
        converged, value_counts = _trim_once(
            joined.filter("entries IS NOT NULL"), by, k, iteration
        )
        results.append(converged)
    return union_all([*results, _trim_groups_locally(value_counts, by, k, iteration)])


def _trim_once(
    value_counts: DataFrame, by: Sequence[str], k: float, completed_rounds: int
) -> tuple[DataFrame, DataFrame]:
    """Run one distributed iteration; return converged results and the remaining value counts."""
    keys = quote_all(by)
    fences = iqr_fences(value_counts, ["value"], by, k, weight="weight")
    flagged = join_group_stats(
        value_counts, fences.select(*keys, "lower_fence", "upper_fence"), by
    ).selectExpr(
        *keys,
        "value",
        "weight",
        "value < lower_fence OR value > upper_fence AS is_outlier",
    )
    n_kept_expr = "sum(if(value IS NULL, 0, weight))"
    group_stats = checkpoint(
        aggregate(
            flagged,
            by,
            "coalesce(bool_or(is_outlier), FALSE) AS changed",
            f"{literal(completed_rounds)} AS rounds",
            "sum(weight) AS n_before",
            f"{n_kept_expr} AS n_kept",
            "min(value) AS min_value",
            "max(value) AS max_value",
            f"try_divide(sum(value * weight), {n_kept_expr}) AS mean",
        )
    )
    trimmed = join_group_stats(
        flagged, group_stats.filter("changed").select(*keys), by
    ).selectExpr(*keys, "if(is_outlier, NULL, value) AS value", "weight")
    return (
        group_stats.filter("NOT changed").drop("changed"),
        aggregate(trimmed, [*by, "value"], "sum(weight) AS weight"),
    )


def _trim_groups_locally(
    value_counts: DataFrame, by: Sequence[str], k: float, completed_rounds: int
) -> DataFrame:
    @F.arrow_udf(_RESULT_SCHEMA)
    def trim_udf(values: pa.Array, weights: pa.Array, sizes: pa.Array) -> pa.Array:
        results = [
            _trim_until_stable(
                group_values.values.to_numpy(), group_weights.values.to_numpy(), k
            )
            for group_values, group_weights in zip(values, weights)
        ]
        rounds, n_kept, *stats = zip(*results)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.add(rounds, completed_rounds), pa.int64()),
                sizes,
                pa.array(n_kept, pa.int64()),
                *(pa.array(stat, pa.float64()) for stat in stats),
            ],
            ["rounds", "n_before", "n_kept", "min_value", "max_value", "mean"],
        )

    groups = aggregate(
        value_counts.repartition(*quote_all(by)),
        by,
        "sort_array(collect_list(if(value IS NULL, NULL, struct(value, weight)))) AS _tally",
        "sum(weight) AS _size",
    )
    return groups.withColumn(
        "_result", trim_udf("_tally.value", "_tally.weight", "_size")
    ).select(*quote_all(by), "_result.*")


def _trim_until_stable(values: np.ndarray, weights: np.ndarray, k: float) -> tuple:
    """Trim one group until convergence and return ``(rounds, count, min, max, mean)``.

    ``values`` must be distinct and sorted in ascending order, with their counts in ``weights``.
    """
    for rounds in count():
        if not len(values):
            return rounds, 0, None, None, None
        cum_weights = np.cumsum(weights)
        ranks = (cum_weights[-1] - 1) * np.array([0.25, 0.75])
        lower, upper = values[
            np.searchsorted(cum_weights, [np.floor(ranks), np.ceil(ranks)], "right")
        ]
        q1, q3 = lower + (upper - lower) * (ranks % 1)
        is_inlier = (values >= q1 - k * (q3 - q1)) & (values <= q3 + k * (q3 - q1))
        if is_inlier.all():
            return (
                rounds,
                cum_weights[-1],
                values[0],
                values[-1],
                (values * weights).sum() / cum_weights[-1],
            )
        values = values[is_inlier]
        weights = weights[is_inlier]
