"""Series and group operations across all entities, without loading a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firstlook.functions.arithmetic import rounded_percentage
from firstlook.functions.missing import value_of
from firstlook.functions.sql import SortKey, quote, quote_all
from firstlook.operators.ordering import number_in_groups, number_rows
from firstlook.operators.reshape import aggregate, drop_missing, nan_to_null
from firstlook.operators.skew import join_group_stats


def series_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """Add a zero-based ``position`` within each series, or across the table if ``by`` is empty."""
    return number_in_groups(df, by, order_by) if by else number_rows(df, order_by)


def first_occurrence(
    df: DataFrame, by: Sequence[str], date_column: str, onset_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per series with ``n_rows`` and the earliest date each measure is positive.

    ``onset_columns`` maps each measure to its output date column, which is null if the measure is
    never positive.
    """
    return aggregate(
        drop_missing(df, by),
        by,
        "count(*) AS n_rows",
        *(
            f"min(if({value_of(df, measure)} > 0, {quote(date_column)}, NULL)) AS {quote(name)}"
            for measure, name in onset_columns.items()
        ),
    )


def share_of_group(
    df: DataFrame, column: str, by: Sequence[str], digits: int = 2
) -> DataFrame:
    """Add a column's ``group_total`` and each row's ``pct`` of it. Missing values count as 0."""
    if not by:
        raise ValueError("name at least one column to group by")
    rows = drop_missing(nan_to_null(df), by).drop("group_total", "pct")
    value = f"coalesce({quote(column)}, 0)"
    return join_group_stats(
        rows, aggregate(rows, by, f"sum({value}) AS group_total"), by
    ).selectExpr(
        *quote_all(rows.columns),
        "group_total",
        f"{rounded_percentage(value, 'group_total', digits)} AS pct",
    )
