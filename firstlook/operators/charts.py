"""Chart data preparation. Spark aggregates the data; any plotting library can render it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstlook.functions.arithmetic import log10_or_null
from firstlook.functions.missing import value_of
from firstlook.functions.sql import SortKey, item_at, literal, quote, quote_all
from firstlook.operators.correlation import correlation_matrix
from firstlook.operators.ordering import head_rows, number_rows
from firstlook.operators.reshape import (
    aggregate,
    aggregate_columns,
    drop_missing,
    nan_to_null,
    numeric_columns,
    select_column_statistics,
    unpivot_numeric,
    unpivot,
)
from firstlook.operators.rows import select_columns
from firstlook.operators.series import series_position
from firstlook.operators.skew import join_column_stats

_MIN_MAX_AGGREGATES = {"min_value": "double(min({0}))", "max_value": "double(max({0}))"}


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    by: Sequence[str] = (),
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Count each column's values in ``bins`` equal-width bins spanning that column's range.

    Returns ``by``, ``column_name``, ``bin``, the edges ``lo`` and ``hi``, and ``n``. Empty bins are
    included. Upper edges are exclusive, except in the last bin. All-null columns produce no rows.
    Pass precomputed column ``statistics`` to skip the min/max scan.
    """
    _check_bins(bins)
    keys = quote_all([*by, "column_no"])
    if statistics is None:
        statistics = aggregate_columns(df, columns, _MIN_MAX_AGGREGATES, by)
    ranges = (
        _with_bin_range(select_column_statistics(statistics, columns))
        .filter("_from IS NOT NULL")
        .selectExpr(*keys, "_from", "_to", f"(_to - _from) / {bins} AS _width")
    )
    values = join_column_stats(
        unpivot_numeric(df, columns, by).filter("_value IS NOT NULL"), ranges, by
    )
    range_aggs = [f"max({name}) AS {name}" for name in ("_from", "_to", "_width")]
    counts = aggregate(
        _with_bin(values, "_value", "_from", "_width", bins, "bin"),
        [*by, "column_no", "bin"],
        "count(*) AS n",
        *range_aggs,
    )
    histograms = aggregate(
        counts,
        [*by, "column_no"],
        "map_from_entries(collect_list(struct(bin, n))) AS _n",
        *range_aggs,
    )
    return histograms.selectExpr(
        "*", f"explode(sequence(0L, {bins - 1})) AS bin"
    ).selectExpr(
        *quote_all(by),
        f"{item_at(columns, 'column_no')} AS column_name",
        "bin",
        "_from + bin * _width AS lo",
        f"if(bin = {bins - 1}, _to, _from + (bin + 1) * _width) AS hi",
        "coalesce(_n[bin], 0) AS n",
    )


def histogram_all(
    df: DataFrame, bins: int = 15, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute a :func:`histogram` of every numeric column in at most two table scans."""
    return histogram(df, numeric_columns(df), bins, statistics=statistics)


def scatter_grid(
    df: DataFrame,
    x: str,
    y: str,
    value: str,
    bins: int = 100,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Bin scatter plot points into a ``bins`` by ``bins`` grid and return the non-empty cells.

    Each cell has its bin indices, lower edges, row count ``n`` and ``mean`` value. The grid spans
    the plotted points, or the full range of both columns if ``statistics`` is given.
    """
    _check_bins(bins)
    points = drop_missing(df, [x, y]).selectExpr(
        f"double({quote(x)}) AS x",
        f"double({quote(y)}) AS y",
        f"{value_of(df, value)} AS value",
    )
    if statistics is None:
        statistics, x, y = (
            aggregate_columns(points, ["x", "y"], _MIN_MAX_AGGREGATES),
            "x",
            "y",
        )
    ranges = {row.column_name: row for row in _with_bin_range(statistics).collect()}
    edge_exprs = []
    for axis, axis_range in (("x", ranges[x]), ("y", ranges[y])):
        start = f"double({literal(axis_range['_from'])})"
        width = f"(({literal(axis_range['_to'])} - {start}) / {bins})"
        points = _with_bin(points, axis, start, width, bins, f"{axis}_bin")
        edge_exprs.append(f"{start} + {axis}_bin * {width} AS {axis}_lo")
    cells = aggregate(points, ["x_bin", "y_bin"], "count(*) AS n", "avg(value) AS mean")
    return cells.selectExpr("x_bin", "y_bin", *edge_exprs, "n", "mean")


def heatmap_cells(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """Return correlation heatmap cells with their grid positions and a rounded ``annotation``."""
    return correlation_matrix(df, columns).selectExpr(
        "x_pos AS row_pos",
        "y_pos AS col_pos",
        "col_x AS row_name",
        "col_y AS col_name",
        "n",
        "r",
        f"bround(r, {digits}) AS annotation",
    )


def bar_series(
    df: DataFrame,
    label: str,
    value: str,
    order_by: Sequence[SortKey],
    limit: int | None = None,
) -> DataFrame:
    """Return one bar per input row, with a 0-based sort ``position``, ``label`` and ``value``.

    Ties are broken by label. If ``limit`` is given, only the first ``limit`` bars are returned.
    """
    sort_keys = [*order_by, label]
    bar_expr = f"struct(string({quote(label)}) AS label, double({quote(value)}) AS value) AS _bar"
    rows = nan_to_null(df).selectExpr("*", bar_expr)
    bars = (
        number_rows(rows, sort_keys)
        if limit is None
        else head_rows(rows, sort_keys, limit)
    )
    return bars.select("position", "_bar.*")


def line_series(
    df: DataFrame, column: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column`` as ``value`` with its ``position`` in each series, preserving nulls."""
    return series_position(
        select_columns(df, [*by, *order_by, column]), by, order_by
    ).selectExpr(
        *quote_all(by), "position", *quote_all(order_by), f"{quote(column)} AS value"
    )


def log_series(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the series ``position`` and each column followed by its log10, ``log_<column>``."""
    measure_exprs = []
    for column in columns:
        measure_exprs += [
            quote(column),
            f"{log10_or_null(quote(column))} AS {quote(f'log_{column}')}",
        ]
    numbered = series_position(
        select_columns(df, [*by, *order_by, *columns]), by, order_by
    )
    return numbered.selectExpr(*quote_all([*by, *order_by]), "position", *measure_exprs)


def multi_series(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``series``, ``position`` and ``value`` for a multi-line chart."""
    keys = [*by, *order_by]
    numbered = series_position(select_columns(df, [*keys, *columns]), by, order_by)
    return unpivot(numbered, [*keys, "position"], columns, "series").select(
        *quote_all(keys), "series", "position", "value"
    )


def _with_bin_range(statistics: DataFrame) -> DataFrame:
    """Add the range bounds ``_from`` and ``_to``, padded by 0.5 on each side if min equals max."""
    padding = "if(min_value = max_value, 0.5D, 0D)"
    return statistics.selectExpr(
        "*", f"min_value - {padding} AS _from", f"max_value + {padding} AS _to"
    )


def _check_bins(bins: int) -> None:
    if bins < 1:
        raise ValueError(f"there must be at least one bin, got {bins}")


def _with_bin(
    df: DataFrame, value: str, start: str, width: str, bins: int, name: str
) -> DataFrame:
    """Add the index of the last bin whose lower edge is at most ``value`` as column ``name``.

    The index is estimated by division, but floating-point rounding can give the wrong bin near an
    edge. Those few values fall back to a search of all edges, computed exactly as in the output.
    """

    def at_or_above_edge(edge_index: str | int) -> str:
        return f"{value} >= {start} + ({edge_index}) * {width}"

    last_bin = bins - 1
    estimated_bin = f"least(floor(try_divide({value} - {start}, {width})), {last_bin})"
    is_correct = f"{at_or_above_edge('_guess')} AND (_guess = {last_bin} OR NOT {at_or_above_edge('_guess + 1')})"
    edges = ", ".join(f"{start} + {edge_index} * {width}" for edge_index in range(bins))
    sorted_desc = f"sort_array(array_append(array({edges}), {value}), FALSE)"
    fallback_bin = f"{bins} - array_position({sorted_desc}, {value})"
    return df.selectExpr("*", f"{estimated_bin} AS _guess").selectExpr(
        "* EXCEPT (_guess)", f"if({is_correct}, _guess, {fallback_bin}) AS {name}"
    )
