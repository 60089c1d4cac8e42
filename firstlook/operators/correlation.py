"""Pearson correlation across many columns, using pairwise-complete observations.

Built-in aggregates would need thousands of buffers for a wide table. Instead, each partition is
reduced to a few moment matrices by matrix multiplication, and Spark merges one small row per
partition and column pair.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.functions.arithmetic import clamp, pearson
from firstlook.functions.missing import value_of
from firstlook.functions.sql import item_at, over, quote_all
from firstlook.operators.reshape import aggregate, drop_missing

_PAIR_KEYS = ("x_pos", "y_pos")

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5


def pairwise_correlation(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate every unordered column pair, including self-pairs, in one pass.

    Returns one row per pair. ``x_pos <= y_pos`` are the indices of ``col_x`` and ``col_y`` in
    ``columns``. ``n`` counts the rows where both are present. ``r`` is null if either column is
    constant on those rows.
    """
    correlations = (
        _correlate_groups(df, columns, by) if by else _correlate_table(df, columns)
    )
    return correlations.selectExpr(
        *quote_all(by),
        "x_pos",
        "y_pos",
        f"{item_at(columns, 'x_pos')} AS col_x",
        f"{item_at(columns, 'y_pos')} AS col_y",
        "n",
        "if(x_pos = y_pos, signum(r), r) AS r",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Expand :func:`pairwise_correlation` into the full symmetric matrix."""
    symmetric_pairs = (
        "array(struct(x_pos, y_pos, col_x, col_y), "
        "struct(y_pos AS x_pos, x_pos AS y_pos, col_y AS col_x, col_x AS col_y))"
    )
    return pairwise_correlation(df, columns, by).selectExpr(
        *quote_all(by), f"inline(array_distinct({symmetric_pairs}))", "n", "r"
    )


def _correlate_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Correlate within groups by exploding rows into column pairs and using built-in aggregates."""
    value_exprs = ", ".join(f"double({value_of(df, column)})" for column in columns)
    rows = drop_missing(df, by).selectExpr(
        *quote_all(by), f"array({value_exprs}) AS _values"
    )
    pairs = _explode_column_pairs(rows, len(columns)).selectExpr(
        "*",
        "if(_values[y_pos] IS NULL, NULL, _values[x_pos]) AS _x",
        "if(_values[x_pos] IS NULL, NULL, _values[y_pos]) AS _y",
    )
    return aggregate(
        pairs, [*by, *_PAIR_KEYS], "count(_x) AS n", f"{pearson('_x', '_y')} AS r"
    )


def _correlate_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Use positional aliases because mapInArrow does not support dots in column names.
    aliased = df.selectExpr(
        *(f"{name} AS _{i}" for i, name in enumerate(quote_all(columns)))
    )
    moments = aliased.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    all_pairs = _explode_column_pairs(
        df.sparkSession.range(0, 1, 1, 1), len(columns)
    ).select(*_PAIR_KEYS)
    return _merge_partition_moments(
        moments.unionByName(all_pairs, allowMissingColumns=True)
    )


def _explode_column_pairs(df: DataFrame, n_columns: int) -> DataFrame:
    with_x_pos = df.selectExpr("*", f"explode(sequence(0L, {n_columns - 1})) AS x_pos")
    return with_x_pos.selectExpr(
        "*", f"explode(sequence(x_pos, {n_columns - 1})) AS y_pos"
    )


class _Moments(NamedTuple):
    """Square moment matrices. ``[i, j]`` describes column ``i`` where ``j`` is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


_MOMENTS_SCHEMA = (
    "x_pos bigint, y_pos bigint, n bigint, mean_x double, mean_y double, "
    "sxx double, syy double, sxy double"
)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of centred moments per column pair."""
    block_moments = map(_compute_block_moments, batches)
    if (first := next(block_moments, None)) is None:
        return
    total = reduce(_merge_block_moments, block_moments, first)
    x, y = np.triu_indices(len(total.n))
    yield pa.record_batch(
        {
            "x_pos": x,
            "y_pos": y,
            "n": total.n[x, y].astype(np.int64),
            "mean_x": total.mean[x, y],
            "mean_y": total.mean[y, x],
            "sxx": total.squares[x, y],
            "syy": total.squares[y, x],
            "sxy": total.products[x, y],
        }
    ).filter(total.n[x, y] > 0)


def _compute_block_moments(block: pa.RecordBatch) -> _Moments:
    """Compute a batch's moments, multiplying by the validity mask for pairwise deletion."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in block], np.float64
    )
    is_valid = ~np.isnan(values)
    weights = is_valid.astype(np.float64)
    shifted = np.where(is_valid, values, 0.0)
    centre = shifted.sum(axis=1, keepdims=True) / np.maximum(
        weights.sum(axis=1, keepdims=True), 1
    )
    shifted = (shifted - centre) * weights
    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = (shifted * shifted) @ weights.T
    offset = sums / np.maximum(n, 1)
    mean = centre + offset
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T
    # Recompute pairs that are constant or near-constant on their complete rows around the pairwise
    # mean, so that a constant column has exactly zero variance.
    for i, j in np.argwhere(squares < raw_squares * _CANCELLATION_THRESHOLD):
        pair_values = values[[i, j]][:, is_valid[i] & is_valid[j]]
        pair_means = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(axis=1)
        x, y = pair_values - pair_means[:, None]
        mean[i, j], squares[i, j] = pair_means[0], x @ x
        products[i, j] = products[j, i] = x @ y
    return _Moments(n, np.where(n > 0, mean, 0.0), squares, products)


def _merge_block_moments(a: _Moments, b: _Moments) -> _Moments:
    """Merge centred moments using the pairwise update of Chan, Golub and LeVeque."""
    n = a.n + b.n
    weight_b = b.n / np.maximum(n, 1)
    delta = b.mean - a.mean
    return _Moments(
        n,
        a.mean + delta * weight_b,
        a.squares + b.squares + delta * delta * a.n * weight_b,
        a.products + b.products + delta * delta.T * a.n * weight_b,
    )


def _merge_partition_moments(moments: DataFrame) -> DataFrame:
    """Merge partial moments into ``n`` and ``r`` for each column pair.

    Each partition contributes at most one row per pair, regardless of data size or skew.
    """
    window = over(_PAIR_KEYS)
    # Subtract the minimum mean first so that equal means stay exactly equal despite rounding.
    shifted = moments.selectExpr(
        "*",
        *(f"mean_{axis} - min(mean_{axis}) {window} AS gap_{axis}" for axis in "xy"),
    )
    centred = shifted.selectExpr(
        "*",
        *(
            f"gap_{axis} - sum(n * gap_{axis}) {window} / sum(n) {window} AS d{axis}"
            for axis in "xy"
        ),
    )
    denominator = "sqrt(sum(sxx + n * dx * dx)) * sqrt(sum(syy + n * dy * dy))"
    r_expr = f"try_divide(sum(sxy + n * dx * dy), {denominator})"
    return aggregate(
        centred, _PAIR_KEYS, "coalesce(sum(n), 0) AS n", f"{clamp(r_expr, -1, 1)} AS r"
    )
