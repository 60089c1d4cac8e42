"""Outlier detection with Tukey fences: values more than ``k`` IQRs beyond the quartiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstlook.functions.sql import literal, quote, quote_all
from firstlook.operators.quantiles import QUARTILES, describe_distributions
from firstlook.operators.reshape import (
    aggregate,
    drop_missing,
    nan_to_null,
    select_column_statistics,
    unpivot_numeric,
)
from firstlook.operators.skew import join_group_stats, join_column_stats

FENCE_FACTOR = 1.5


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_FACTOR,
    weight: str | None = None,
) -> DataFrame:
    """Return the counts, mean, exact quartiles, ``iqr`` and fences for each group and column."""
    quartiles = describe_distributions(df, columns, QUARTILES, by, weight).selectExpr(
        "*", "quantiles[0] AS q1", "quantiles[1] AS median", "quantiles[2] AS q3"
    )
    return _with_fences(quartiles, by, k)


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_FACTOR,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Extend :func:`iqr_fences` with whiskers, ``n_outliers`` and the mean excluding outliers.

    A whisker ends at the outermost value within the fences, but never inside the box. Pass
    precomputed column ``statistics`` to avoid recomputing the quartiles.
    """
    keys = [*by, "column_no"]
    if statistics is None:
        fences = iqr_fences(df, columns, by, k)
    else:
        fences = _with_fences(select_column_statistics(statistics, columns), by, k)
    values = join_column_stats(
        unpivot_numeric(df, columns, by),
        fences.select(*quote_all(keys), "lower_fence", "upper_fence"),
        by,
    )
    inlier_expr = "if(_value >= lower_fence AND _value <= upper_fence, _value, NULL)"
    inlier_stats = aggregate(
        values,
        keys,
        f"min({inlier_expr}) AS _least",
        f"max({inlier_expr}) AS _greatest",
        f"count(_value) - count({inlier_expr}) AS n_outliers",
        f"avg({inlier_expr}) AS fenced_mean",
    )
    return fences.join(inlier_stats, keys, "left").selectExpr(
        *(quote(column) for column in fences.columns if column != "column_no"),
        "least(q1, _least) AS whisker_low",
        "greatest(q3, _greatest) AS whisker_high",
        "coalesce(n_outliers, 0) AS n_outliers",
        "fenced_mean",
    )


def box_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    k: float = FENCE_FACTOR,
    peers: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose value is strictly outside their group's fences.

    Adds ``n_peers`` (the group's non-missing count), both fences, and ``side`` ('low' or 'high').
    The fences are computed from ``peers`` if provided, otherwise from ``df``.
    """
    fences = iqr_fences(df if peers is None else peers, [column], by, k).selectExpr(
        *quote_all(by), "n AS n_peers", "lower_fence", "upper_fence"
    )
    rows = drop_missing(df, [column])
    if by:
        rows = join_group_stats(rows, fences, by)
    else:
        # Inline the fences as literals so predicate pushdown can skip files with no outliers.
        [fence_row] = fences.collect()
        rows = rows.selectExpr(
            "*",
            f"{literal(fence_row.n_peers)} AS n_peers",
            f"double({literal(fence_row.lower_fence)}) AS lower_fence",
            f"double({literal(fence_row.upper_fence)}) AS upper_fence",
        )
    value = quote(column)
    return nan_to_null(
        rows.filter(f"{value} < lower_fence OR {value} > upper_fence")
    ).selectExpr(
        *quote_all(df.columns),
        "n_peers",
        "lower_fence",
        "upper_fence",
        f"if({value} < lower_fence, 'low', 'high') AS side",
    )


def _with_fences(quartiles: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    fence_offset = f"{literal(float(k))} * (q3 - q1)"
    return quartiles.selectExpr(
        *quote_all(
            [
                *by,
                "column_no",
                "column_name",
                "n_rows",
                "n",
                "mean",
                "q1",
                "median",
                "q3",
            ]
        ),
        "q3 - q1 AS iqr",
        f"q1 - {fence_offset} AS lower_fence",
        f"q3 + {fence_offset} AS upper_fence",
    )
