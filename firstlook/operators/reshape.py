"""Helpers for reshaping DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from firstlook.functions.missing import all_present, value_of
from firstlook.functions.sql import literal, literal_list, quote, quote_all

_COLUMNS_PER_BATCH = 20


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the integer, float and decimal columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def batch_columns(columns: Sequence) -> list[Sequence]:
    """Split columns into batches for separate, column-pruned scans.

    With too many columns at once, Spark's generated code is too large for the JVM to compile.
    """
    starts = range(0, len(columns), _COLUMNS_PER_BATCH)
    return [columns[start : start + _COLUMNS_PER_BATCH] for start in starts]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a column named ``label`` that holds each DataFrame's key."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {quote(label)}", "*")
        for key, df in dfs.items()
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.filter(all_present(df, columns)) if columns else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    exprs = {column: value_of(df, column) for column in df.columns}
    if all(expr == quote(column) for column, expr in exprs.items()):
        return df
    return df.selectExpr(
        *(f"{expr} AS {quote(column)}" for column, expr in exprs.items())
    )


def aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """Group by the named columns, including null keys, and evaluate SQL aggregate expressions."""
    return df.groupBy(*quote_all(by)).agg(*map(F.expr, expressions))


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same statistics for many columns in one pass, with one row per group and column.

    Each statistic is a SQL aggregate template with ``{0}`` as the column placeholder. The result
    has ``by``, ``column_no`` (the index in ``columns``), ``column_name`` and the statistics.
    """
    if not columns:
        raise ValueError("there is no column to summarise")
    structs = []
    for index, column in enumerate(columns):
        value = value_of(df, column)
        fields = [
            f"{template.format(value)} AS {name}"
            for name, template in statistics.items()
        ]
        structs.append(
            f"struct({index} AS column_no, {literal(column)} AS column_name, {', '.join(fields)})"
        )
    wide_df = aggregate(
        drop_missing(df, by), by, f"array({', '.join(structs)}) AS _columns"
    )
    return wide_df.selectExpr(*quote_all(by), "inline_outer(_columns)")


def select_column_statistics(
    column_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter per-column statistics to ``columns`` and renumber ``column_no`` in that order."""
    index_expr = f"int(array_position(array({literal_list(columns)}), column_name)) - 1"
    return column_stats.withColumn("column_no", F.expr(index_expr)).filter(
        "column_no >= 0"
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    only: Iterable[int] | None = None,
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``ids``, ``column_no`` and a nullable double ``_value``.

    ``only`` restricts the unpivot to the given column indices.
    """
    if not columns:
        raise ValueError("there is no column to summarise")
    indices = sorted(range(len(columns)) if only is None else only)
    batch_dfs = []
    for batch in batch_columns(indices):
        values = ", ".join(f"double({value_of(df, columns[index])})" for index in batch)
        batch_dfs.append(
            df.selectExpr(
                *quote_all(ids), f"posexplode(array({values})) AS (_place, _value)"
            ).selectExpr(
                *quote_all(ids),
                f"array({', '.join(map(str, batch))})[_place] AS column_no",
                "_value",
            )
        )
    return union_all(batch_dfs)


def unpivot(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], label: str
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``ids``, the column name as ``label``, and ``value``."""
    return nan_to_null(df).unpivot(quote_all(ids), quote_all(columns), label, "value")
