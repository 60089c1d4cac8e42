"""Table profiling: shape, schema and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.arithmetic import percentage
from firstlook.functions.missing import MASK_WIDTH, missing_bitmasks, value_of
from firstlook.functions.sql import item_at, literal, quote_all
from firstlook.operators.reshape import aggregate, drop_missing


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr(
        "count(*) AS n_rows", f"{literal(len(df.columns))} AS n_columns"
    )


def table_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile shape, schema and missing values in one pass, with one row per group and column.

    ``missing_rank`` ranks columns from 1 by descending missing count, with ties in schema order.
    """
    fields = [field for field in df.schema if field.name not in by]
    names = [field.name for field in fields]
    types = [field.dataType.simpleString() for field in fields]
    count_exprs = ", ".join(f"count({value_of(df, name)})" for name in names)
    counts = aggregate(
        drop_missing(df, by),
        by,
        "count(*) AS n_rows",
        f"array({count_exprs}) AS _present",
    )
    ranking = (
        "array_sort(transform(_present, (n, place) -> struct(n AS n, place AS place)))"
    )
    return counts.selectExpr(
        "*", f"posexplode({ranking}) AS (_rank, _column)"
    ).selectExpr(
        *quote_all(by),
        f"{item_at(names, '_column.place')} AS column_name",
        "bigint(_column.place) AS position",
        f"{item_at(types, '_column.place')} AS data_type",
        "n_rows",
        f"{literal(len(fields))} AS n_columns",
        "n_rows - _column.n AS n_missing",
        f"{percentage('n_rows - _column.n', 'n_rows')} AS missing_pct",
        "_rank + 1L AS missing_rank",
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``position``, name, data type and non-missing count."""
    return table_profile(df).selectExpr(
        "position", "column_name", "data_type", "n_rows - n_missing AS n_present"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's missing count, fraction and percentage, highest first."""
    return table_profile(df).selectExpr(
        "missing_rank",
        "column_name",
        "n_missing",
        "try_divide(n_missing, n_rows) AS missing_share",
        "missing_pct",
    )


def count_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return a single row counting the columns with and without missing values."""
    return table_profile(df).selectExpr(
        "count_if(n_missing > 0) AS gappy_columns",
        "count_if(n_missing = 0) AS complete_columns",
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count the rows for each observed combination of missing columns.

    ``pattern`` lists the missing columns in schema order and is empty for complete rows.
    """
    masks = {
        f"mask_{i}": mask for i, mask in enumerate(missing_bitmasks(df, df.columns))
    }
    missing_name_exprs = ", ".join(
        f"if(getbit(mask_{index // MASK_WIDTH}, {index % MASK_WIDTH}) = 1, {literal(name)}, NULL)"
        for index, name in enumerate(df.columns)
    )
    masks_df = df.selectExpr(*(f"{mask} AS {name}" for name, mask in masks.items()))
    patterns = aggregate(masks_df, list(masks), "count(*) AS n_rows").selectExpr(
        f"concat_ws(',', {missing_name_exprs}) AS pattern",
        f"bigint({' + '.join(f'bit_count({name})' for name in masks)}) AS n_columns",
        "n_rows",
    )
    return with_share(patterns, "n_rows", of=df)


def with_share(counts: DataFrame, column: str, of: DataFrame) -> DataFrame:
    """Add ``share``: ``column`` divided by the row count of the ``of`` DataFrame."""
    return counts.withColumn(
        "share", F.try_divide(column, of.selectExpr("count(*)").scalar())
    )
