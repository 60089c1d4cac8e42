"""Row-level transformations that require no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType

from firstlook.functions.dates import date_or_error, elapsed_days, timestamp_or_error
from firstlook.functions.missing import NULL_MARKERS
from firstlook.functions.sql import is_in, literal, quote
from firstlook.operators.reshape import nan_to_null, numeric_columns


def derive_measures(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, treating NaN inputs as null."""
    columns = {column: quote(column) for column in df.columns} | dict(expressions)
    return nan_to_null(df).selectExpr(
        *(f"{expression} AS {quote(name)}" for name, expression in columns.items())
    )


def normalize_missing(
    df: DataFrame, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace NaN and strings that exactly match one of ``markers`` with null in every column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return derive_measures(
        df,
        {
            name: f"if({is_in(quote(name), markers)}, NULL, {quote(name)})"
            for name in string_columns
        },
    )


def parse_dates(df: DataFrame, column: str, pattern: str | None = None) -> DataFrame:
    """Parse a string column as dates. Invalid values fail the job.

    Values must match yyyy-MM-dd exactly, unless ``pattern`` specifies another Spark date pattern.
    A column that is already a date is left unchanged.
    """
    if isinstance(df.schema[column].dataType, DateType):
        return df
    value = quote(column)
    if pattern is None:
        return derive_measures(df, {column: date_or_error(value)})
    error_message = f"concat({literal(f'not a day written as {pattern}: ')}, {value})"
    parsed = f"coalesce(try_to_date({value}, {literal(pattern)}), raise_error({error_message}))"
    return derive_measures(df, {column: f"if({value} IS NULL, NULL, {parsed})"})


def parse_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as timestamps without a time zone. Invalid values fail the job.

    Accepts yyyy-MM-dd, optionally followed by a space or T and HH:mm, with optional seconds and up
    to six fractional digits. Formats may be mixed, and omitted time fields default to zero.
    """
    return derive_measures(df, {column: timestamp_or_error(quote(column))})


def days_between(df: DataFrame, start: str, end: str, name: str = "days") -> DataFrame:
    """Add the number of whole days from ``start`` to ``end`` (both dates or both timestamps)."""
    if isinstance(df.schema[start].dataType, DateType):
        days = f"bigint(datediff({quote(end)}, {quote(start)}))"
    else:
        days = elapsed_days(quote(start), quote(end))
    return derive_measures(df, {name: days})


def round_numeric(df: DataFrame, digits: int | Mapping[str, int]) -> DataFrame:
    """Round half to even, using one scale for all numeric columns or a per-column mapping."""
    scales = (
        dict.fromkeys(numeric_columns(df), digits)
        if isinstance(digits, int)
        else digits
    )
    return derive_measures(
        df,
        {
            column: f"bround({quote(column)}, {scale})"
            for column, scale in scales.items()
        },
    )
