"""Single-pass approximate statistics with known accuracy, using bounded-size mergeable sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, MapType, StructType

from firstlook.functions.sql import literal, literal_list, quote, quote_all
from firstlook.operators.quantiles import QUARTILES
from firstlook.operators.reshape import (
    aggregate,
    aggregate_columns,
    drop_missing,
    numeric_columns,
)
from firstlook.operators.scalars import derive_measures
from firstlook.operators.skew import limit_sketch_partitions

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

_NESTED_TYPES = (ArrayType, MapType, StructType)


def approx_describe(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return each numeric column's exact count, mean, min and max, with approximate quartiles.

    A quartile's rank is off by at most ``rank_error`` times the number of values.
    """
    statistics = {
        "n": "count({0})",
        "mean": "double(avg({0}))",
        "min_value": "double(min({0}))",
        "quartiles": _sketched_quantiles("double({0})", QUARTILES, rank_error),
        "max_value": "double(max({0}))",
    }
    return aggregate_columns(
        limit_sketch_partitions(df), numeric_columns(df), statistics
    ).selectExpr(
        "column_name",
        "n",
        "mean",
        "min_value",
        "quartiles[0] AS q1",
        "quartiles[1] AS median",
        "quartiles[2] AS q3",
        "max_value",
    )


def approx_group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probs: Mapping[str, float],
    rank_error: float = 0.005,
) -> DataFrame:
    """Return each group's exact count ``n`` and a named column for each approximate quantile.

    Every quantile is a value that occurs in the group.
    """
    sketch = _sketched_quantiles(quote(column), list(probs.values()), rank_error)
    groups = aggregate(
        drop_missing(df, [*by, column]), by, "count(*) AS n", f"{sketch} AS _found"
    )
    return groups.selectExpr(
        *quote_all(by),
        "n",
        *(f"_found[{i}] AS {quote(name)}" for i, name in enumerate(probs)),
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    sketch = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_REGISTER_BITS})"
    )
    statistics = {
        "n_present": "count({0})",
        "estimate": f"hll_sketch_estimate({sketch})",
    }
    nested = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    # Spark cannot hash maps, so serialize nested values to JSON.
    flat_df = derive_measures(df, {name: f"to_json({quote(name)})" for name in nested})
    return aggregate_columns(
        limit_sketch_partitions(flat_df), df.columns, statistics
    ).selectExpr("column_name", "n_present", "least(estimate, n_present) AS n_distinct")


def approx_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Find a column's frequent values (heavy hitters) without shuffling the input rows.

    Returns every value that occurs at least ``min_share * n_total`` times, and none below half that
    threshold. The error in ``n_estimate`` is less than ``min_share * n_total / 4``.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total count.
    max_items_tracked = math.ceil(16 / min_share)
    sketch = f"approx_top_k({quote(column)}, {math.ceil(2 / min_share)}, {max_items_tracked})"
    return (
        limit_sketch_partitions(drop_missing(df, [column]))
        .selectExpr("count(*) AS n_total", f"{sketch} AS frequent")
        .selectExpr("n_total", "inline(frequent) AS (item, n_estimate)")
        .filter(f"n_estimate >= {literal(0.75 * min_share)} * n_total")
        .selectExpr(f"item AS {quote(column)}", "n_estimate", "n_total")
    )


def _sketched_quantiles(value: str, probs: Sequence[float], rank_error: float) -> str:
    """Build SQL for a Greenwald-Khanna sketch, doubling the accuracy to allow for merge error."""
    accuracy = math.ceil(2 / rank_error)
    return f"percentile_approx({value}, array({literal_list(map(float, probs))}), {accuracy})"
