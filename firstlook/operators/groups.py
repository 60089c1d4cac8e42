"""Grouped counts, means and rankings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.missing import NULL_MARKERS, value_of
from firstlook.functions.sql import (
    Descending,
    is_in,
    item_at,
    literal,
    quote,
    quote_all,
)
from firstlook.operators.ordering import head_rows, number_rows, top_k
from firstlook.operators.profile import with_share
from firstlook.operators.reshape import aggregate, drop_missing, unpivot
from firstlook.operators.rows import filter_not_equal, select_columns
from firstlook.operators.scalars import derive_measures
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value's count ``n`` and ``share`` of all rows, most frequent first.

    The denominator includes rows with a missing value, so the shares may sum to less than 1.
    """
    counts = aggregate(drop_missing(df, [column]), [column], "count(*) AS n")
    return with_share(counts, "n", of=df).orderBy(F.desc("n"), quote(column))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and rank the values of several columns in one pass. Values are cast to strings.

    ``position`` is the 1-based rank within a column by descending count, with ties broken by value.
    """
    counts = _count_text_values(df, columns)
    ranked = number_rows(
        counts, [Descending("n"), "value"], first=1, section="column_name"
    )
    return with_share(ranked, "n", of=df).select(
        "column_name", "value", "n", "share", "position"
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from their canonical spelling only in case or surrounding spaces.

    Such variants split a category into several groups. Each is returned with its count ``n``, the
    canonical spelling ``usual`` and its count ``n_usual``. The canonical spelling is the most
    frequent one, with ties broken by sort order.
    """
    category_keys = ["column_name", "folded"]
    counts = checkpoint(
        _count_text_values(df, columns).selectExpr("*", "lower(trim(value)) AS folded")
    )
    canonical = aggregate(
        counts,
        category_keys,
        "min(struct(-n, value)).value AS usual",
        "max(n) AS n_usual",
        "count(*) AS spellings",
    ).filter("spellings > 1")
    variants = join_group_stats(counts, canonical, category_keys).filter(
        "value != usual"
    )
    return variants.select("column_name", "value", "n", "usual", "n_usual")


def normalize_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values in ``columns`` with their canonical spelling (see :func:`spelling_variants`).

    Values are trimmed first, and any that then match a null marker become null.
    """
    trim_exprs = {name: f"trim({quote(name)})" for name in columns}
    clean_exprs = {
        name: f"if({is_in(expr, NULL_MARKERS)}, NULL, {expr})"
        for name, expr in trim_exprs.items()
    }
    normalized = derive_measures(df, clean_exprs)
    variants = spelling_variants(normalized, columns)
    for name in columns:
        column_variants = variants.filter(f"column_name = {literal(name)}")
        lookup = column_variants.selectExpr(
            f"value AS {quote(name)}", "usual AS _usual"
        )
        joined = join_group_stats(normalized, lookup, [name], "left")
        normalized = derive_measures(
            joined, {name: f"coalesce(_usual, {quote(name)})"}
        ).drop("_usual")
    return normalized.select(*quote_all(df.columns))


def group_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each column's ``mean_<column>`` per group, sorted by ``keys``."""
    mean_exprs = (
        f"avg({value_of(df, column)}) AS {quote(f'mean_{column}')}"
        for column in columns
    )
    groups = aggregate(drop_missing(df, keys), keys, "count(*) AS n_rows", *mean_exprs)
    return groups.orderBy(*quote_all(keys)) if keys else groups


def crosstab(df: DataFrame, margins: Mapping[str, str], column: str) -> DataFrame:
    """Cross-tabulate two keys with margins: ``n_rows``, overall ``share`` and ``mean_<column>``.

    ``margins`` maps each key to the ``level`` label of its subtotals; the other levels are 'cell'
    and 'all'. Rows with a null key count only towards levels that do not group by that key.
    ``key_position`` and ``share_position`` number each level's groups from 1, by key and by
    descending share respectively.
    """
    (first_key, first_level), (second_key, second_level) = margins.items()
    keys = quote_all(margins)
    cells = aggregate(
        select_columns(df, [first_key, second_key, column]),
        [first_key, second_key],
        "count(*) AS _rows",
        f"count({quote(column)}) AS _values",
        f"sum(double({quote(column)})) AS _sum",
    )
    keys_not_null = " AND ".join(
        f"(grouping({key}) = 1 OR {key} IS NOT NULL)" for key in keys
    )
    agg_exprs = [
        f"{item_at(['cell', first_level, second_level, 'all'], 'int(grouping_id())')} AS level",
        f"{keys_not_null} AS _is_group",
        "sum(_rows) AS n_rows",
        f"try_divide(sum(_sum), sum(_values)) AS {quote(f'mean_{column}')}",
    ]
    groups = checkpoint(cells.cube(*keys).agg(*map(F.expr, agg_exprs))).filter(
        "_is_group"
    )
    numbered = number_rows(
        groups, [first_key, second_key], "key_position", first=1, section="level"
    )
    sort_keys = [Descending("n_rows"), "key_position"]
    ranked = number_rows(
        numbered, sort_keys, "share_position", first=1, section="level"
    )
    share = F.col("n_rows") / groups.selectExpr("max(n_rows)").scalar()
    return ranked.withColumn("share", share).select(
        "level",
        "key_position",
        "share_position",
        *keys,
        "n_rows",
        "share",
        quote(f"mean_{column}"),
    )


def top_groups_by_mean(df: DataFrame, key: str, column: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` groups by ``mean``, with their ``n_values`` and ``n_rows`` counts."""
    return top_k(_group_means_with_counts(df, key, column), "mean", k, [key])


def supported_group_means(
    df: DataFrame, key: str, column: str, min_values: int, k: int = 10
) -> DataFrame:
    """Like :func:`top_groups_by_mean`, limited to groups with at least ``min_values`` values.

    ``overall_position`` is the group's rank before that filter is applied.
    """
    ranked = number_rows(
        _group_means_with_counts(df, key, column),
        [Descending("mean"), key],
        "overall_position",
        first=1,
    )
    return head_rows(
        ranked.filter(f"n_values >= {min_values}"), ["overall_position"], k, first=1
    )


def total_row_rollup(
    df: DataFrame, entity: str, date: str, columns: Sequence[str], label: str
) -> DataFrame:
    """Return the detail rows plus a recomputed total row per date, flagged by ``is_total``.

    Total rows use ``label`` as their entity and replace any existing rows with that label.
    """
    details = filter_not_equal(
        select_columns(df, [entity, date, *columns]), entity, label
    )
    measures = quote_all(columns)
    totals = aggregate(
        details, [date], *(f"coalesce(sum({name}), 0) AS {name}" for name in measures)
    )
    return details.selectExpr(
        quote(entity), quote(date), "FALSE AS is_total", *measures
    ).union(totals.selectExpr(literal(label), quote(date), "TRUE", *measures))


def _count_text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    strings = df.selectExpr(
        *(f"string({value_of(df, name)}) AS {quote(name)}" for name in columns)
    )
    values = unpivot(strings, [], columns, "column_name").filter("value IS NOT NULL")
    return aggregate(values, ["column_name", "value"], "count(*) AS n")


def _group_means_with_counts(df: DataFrame, key: str, column: str) -> DataFrame:
    value_expr = value_of(df, column)
    return aggregate(
        drop_missing(df, [key]),
        [key],
        f"avg({value_expr}) AS mean",
        f"count({value_expr}) AS n_values",
        "count(*) AS n_rows",
    ).filter("n_values > 0")
