"""Null-safe row filtering and column selection."""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.missing import value_of
from firstlook.functions.sql import Scalar, literal, quote, quote_all
from firstlook.operators.reshape import aggregate, drop_missing, nan_to_null
from firstlook.operators.skew import join_group_stats


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. Names are treated literally, including dots."""
    return df.selectExpr(
        *(f"{value_of(df, column)} AS {quote(column)}" for column in columns)
    )


def filter_equals(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Return the rows where ``column`` equals ``value``."""
    return nan_to_null(df.filter(f"{quote(column)} = {literal(value)}"))


def filter_not_equal(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Return the complement of :func:`filter_equals`, including rows with a missing value."""
    return filter_rows(
        df, f"{quote(column)} IS NULL OR {quote(column)} != {literal(value)}"
    )


def filter_on_date(df: DataFrame, column: str, day: date | str) -> DataFrame:
    """Return the rows for ``day``. A timestamp column matches only at midnight.

    The literal is cast instead of the column to allow predicate pushdown.
    """
    column_type = df.schema[column].dataType.simpleString()
    return nan_to_null(
        df.filter(f"{quote(column)} = CAST({literal(day)} AS {column_type})")
    )


def filter_project(
    df: DataFrame, predicates: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the rows that match all ``predicates``."""
    filtered_df = filter_rows(
        df, reduce(and_, map(_as_column, predicates), F.lit(True))
    )
    return filtered_df.select(*quote_all(columns))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Return the rows that match ``predicate``, treating NaN as null.

    Converting NaN to null blocks predicate pushdown on a float column. If the predicate references
    a single float column, rows are therefore prefiltered to those that match either as stored or
    with that column set to null. Spark simplifies this to a plain filter such as ``x > 100`` and
    pushes it down. A predicate that keeps missing floats is not pushed down, and must not be,
    because file-skipping statistics do not record NaN.
    """
    condition = _as_column(predicate)
    float_columns = [name for name in df.columns if value_of(df, name) != quote(name)]
    referenced = [
        name for name in float_columns if _may_reference_column(str(condition), name)
    ]
    if len(referenced) == 1:
        typed_null = F.lit(None).cast(df.schema[referenced[0]].dataType)
        nulled_df = df.withColumns(
            {
                "_row": F.expr("struct(*)"),
                "_as_stored": condition,
                referenced[0]: typed_null,
            }
        )
        df = nulled_df.filter(F.col("_as_stored") | condition).select("_row.*")
    return nan_to_null(df).filter(condition)


def drop_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Drop the rows that match ``predicate``, keeping those where it evaluates to null."""
    condition = _as_column(predicate)
    return filter_rows(df, condition.isNull() | ~condition)


def null_as_false(predicate: Column | str) -> Column:
    """Return ``predicate`` with null results coalesced to false."""
    return F.coalesce(_as_column(predicate), F.lit(False))


def drop_by_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows whose ``keys`` occur in ``other``, using a left anti join."""
    keys_df = select_columns(other, keys).distinct()
    return (
        nan_to_null(df)
        .join(keys_df, list(keys), "left_anti")
        .select(*quote_all(df.columns))
    )


def latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the latest date or timestamp in ``column``."""
    latest = df.selectExpr(f"max({quote(column)})").scalar()
    return nan_to_null(df.filter(F.expr(quote(column)) == latest))


def rows_at_extreme(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows with their group's minimum or maximum value.

    Adds ``extreme`` ('min' or 'max'). A row that matches both is returned twice.
    """
    rows = drop_missing(nan_to_null(df), [*by, column])
    name = quote(column)
    extremes = aggregate(
        rows, by, f"min({name}) AS _min", f"max({name}) AS _max"
    ).selectExpr(
        *quote_all(by), f"stack(2, 'min', _min, 'max', _max) AS (extreme, {name})"
    )
    return join_group_stats(rows, extremes, [*by, column]).select(
        "extreme", *quote_all(df.columns)
    )


def smallest_nonzero(
    df: DataFrame, column: str, tiebreak: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the smallest nonzero value in each group.

    Missing values count as nonzero and sort last, so one is selected only if nothing else remains.
    """
    candidates = filter_not_equal(drop_missing(df, by), column, 0)
    sort_keys = ", ".join(
        f"{name} IS NULL, {name}" for name in quote_all([column, *tiebreak])
    )
    min_rows = aggregate(
        candidates, by, f"min_by(struct(*), struct({sort_keys})) AS _row"
    )
    return min_rows.filter("_row IS NOT NULL").select("_row.*")


def _as_column(predicate: Column | str) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def _may_reference_column(expression: str, name: str) -> bool:
    return "`" in name or bool(
        re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", expression)
    )
