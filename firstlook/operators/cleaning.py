"""Handle missing values and invalid rows, and audit the effects of cleaning."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.sql import literal, over, quote, quote_all
from firstlook.operators.profile import table_profile
from firstlook.operators.quantiles import describe_distributions
from firstlook.operators.reshape import nan_to_null, unpivot
from firstlook.operators.rows import null_as_false, select_columns
from firstlook.operators.scalars import derive_measures
from firstlook.operators.summary import column_means
from firstlook.storage.scratch import checkpoint_and_measure


def cleaning_audit(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Count rows before and after dropping those that match ``predicate``, in one pass."""
    return (
        nan_to_null(df)
        .select(null_as_false(predicate).alias("dropped"))
        .selectExpr(
            "count(*) AS rows_before",
            "count_if(dropped) AS rows_dropped",
            "count_if(NOT dropped) AS rows_after",
        )
    )


def drop_sparse_columns(
    df: DataFrame, max_missing_share: float = 0.5
) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose fraction of missing values exceeds ``max_missing_share``.

    Returns the pruned DataFrame and a report with one row per input column. Columns exactly at the
    threshold are kept, as are all columns of an empty table.
    """
    profile = table_profile(df).selectExpr(
        "*",
        "try_divide(n_missing, n_rows) AS missing_share",
        f"n_missing <= n_rows * {literal(float(max_missing_share))} AS kept",
    )
    running_kept_count = f"count_if(kept) {over(['kept'], ['position'])}"
    report, metrics = checkpoint_and_measure(
        profile.selectExpr(
            "column_name",
            "n_missing",
            "missing_share",
            "kept",
            f"if(kept, {running_kept_count} - 1, NULL) AS new_position",
        ),
        kept="collect_set(if(kept, column_name, NULL))",
    )
    kept_columns = [column for column in df.columns if column in metrics["kept"]]
    return select_columns(df, kept_columns), report


def impute_missing(
    df: DataFrame, columns: Sequence[str], strategy: Literal["mean", "median"]
) -> DataFrame:
    """Impute missing values with each column's mean or exact median, casting it to double."""
    if strategy == "mean":
        fill_values = column_means(df, columns).select("column_name", "mean")
    elif strategy == "median":
        fill_values = describe_distributions(df, columns, [0.5]).selectExpr(
            "column_name", "quantiles[0]"
        )
    else:
        raise ValueError(f"strategy must be 'mean' or 'median', got {strategy!r}")
    return derive_measures(
        df,
        {
            column: f"coalesce(double({quote(column)}), {literal(fill_value)})"
            for column, fill_value in fill_values.collect()
        },
    )


def compare_imputations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare both :func:`impute_missing` strategies, with one row per input row and column."""
    column_stats = describe_distributions(df, columns, [0.5]).selectExpr(
        "column_name", "mean AS _mean", "quantiles[0] AS _median"
    )
    values = unpivot(df, keys, columns, "column_name")
    return values.join(F.broadcast(column_stats), "column_name").selectExpr(
        *quote_all(keys),
        "column_name",
        "value IS NULL AS was_missing",
        "coalesce(double(value), _mean) AS mean_filled",
        "coalesce(double(value), _median) AS median_filled",
    )
