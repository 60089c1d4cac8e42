"""Missing value detection: nulls, NaN in float columns, and null markers in raw text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from firstlook.functions.sql import quote

# Strings treated as null in raw input.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

MASK_WIDTH = 63


def value_of(df: DataFrame, column: str) -> str:
    """Return an expression for ``column`` that converts NaN to null.

    Spark treats NaN as greater than any other number, which would corrupt means and rankings.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, DoubleType | FloatType):
        return f"nanvl({quote(column)}, CAST(NULL AS {data_type.simpleString()}))"
    return quote(column)


def all_present(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a predicate that is true when none of ``columns`` is null or NaN."""
    return (
        " AND ".join(f"{value_of(df, column)} IS NOT NULL" for column in columns)
        or "TRUE"
    )


def missing_bitmasks(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Encode each row's missing values as integer bitmasks, which are cheap to shuffle and group.

    Column ``i`` maps to bit ``i % MASK_WIDTH`` of mask ``i // MASK_WIDTH``.
    """
    return [
        " | ".join(
            f"if({value_of(df, column)} IS NULL, {1 << bit}L, 0L)"
            for bit, column in enumerate(columns[start : start + MASK_WIDTH])
        )
        for start in range(0, len(columns), MASK_WIDTH)
    ]
