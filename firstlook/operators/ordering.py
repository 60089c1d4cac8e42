"""Sort, rank and number rows without moving a whole table into a single partition.

Operators that add a column such as ``position`` overwrite any existing one, so they can be chained.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.sql import (
    Descending,
    SortKey,
    item_at,
    literal,
    literal_map,
    over,
    quote,
    quote_all,
)
from firstlook.operators.reshape import aggregate, drop_missing, nan_to_null, unpivot
from firstlook.operators.rows import drop_where
from firstlook.operators.skew import join_group_stats, hot_key_filter
from firstlook.storage.scratch import checkpoint

# Labels below this threshold are looked up with a top-k query, which avoids a full shuffle.
TOP_K_LABELS = 100_000

# The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}L)"


def head_rows(
    df: DataFrame,
    order_by: Sequence[SortKey],
    n: int = 5,
    by: Sequence[str] = (),
    first: int = 0,
) -> DataFrame:
    """Return the first ``n`` rows overall or per group, with ``position`` starting at ``first``.

    Each task keeps only its local top ``n`` rows per group, so few rows are shuffled. For groups,
    Spark only does this up to ``windowGroupLimitThreshold``; for larger ``n``, skewed groups are
    range-partitioned and sorted.
    """
    rows = drop_missing(nan_to_null(df), by)
    rank_expr = f"row_number() {over(by, order_by)} AS _rank"
    if not by:
        ranked = (
            rows.orderBy(*_sort_columns(order_by)).limit(n).selectExpr("*", rank_expr)
        )
    elif n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.selectExpr("*", rank_expr).filter(f"_rank <= {n}")
    else:
        numbered = number_in_groups(rows, by, order_by, "_number").filter(
            f"_number < {n}"
        )
        ranked = numbered.selectExpr("*", "_number + 1 AS _rank")
    return ranked.selectExpr(
        f"_rank + {first - 1}L AS position", *_columns_except(df, "position")
    )


def top_k(
    df: DataFrame,
    column: str,
    k: int,
    tiebreak: Sequence[SortKey],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows by descending ``column``, with a 1-based ``position``."""
    return head_rows(df, [Descending(column), *tiebreak], k, by, first=1)


def rank_slice(
    df: DataFrame, column: str, start: int, stop: int, tiebreak: Sequence[SortKey]
) -> DataFrame:
    """Return the rows at 0-based positions ``[start, stop)``, ranked by descending ``column``."""
    return head_rows(df, [Descending(column), *tiebreak], stop).filter(
        f"position >= {start}"
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values.

    Partial aggregation means each task shuffles only one row per key, regardless of the number of
    duplicates. Null is treated as a regular key value.
    """
    non_key_columns = ", ".join(
        quote(column) for column in df.columns if column not in keys
    )
    last_row_expr = f"max_by(struct({non_key_columns}), struct({', '.join(quote_all(order_by))})) AS _winner"
    return aggregate(nan_to_null(df), keys, last_row_expr).selectExpr(
        *(
            quote(column) if column in keys else f"_winner.{quote(column)}"
            for column in df.columns
        )
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[SortKey],
    name: str = "position",
    first: int = 0,
    section: str | None = None,
) -> DataFrame:
    """Sort globally and add consecutive row numbers starting at ``first``.

    If ``section`` is given, numbering restarts for each value of that low-cardinality column.
    """
    sort_keys = [section, *order_by] if section else order_by
    return _number_checkpointed_rows(
        _sort_and_checkpoint(df, sort_keys), name, first, section
    )


def sort_rows(
    df: DataFrame, column: str, tiebreak: Sequence[SortKey], ascending: bool = True
) -> DataFrame:
    """Sort globally by ``column`` and add a 0-based ``position``."""
    return number_rows(df, [column if ascending else Descending(column), *tiebreak])


def row_index(
    df: DataFrame, order_by: Sequence[SortKey], drop: Column | str | None = None
) -> DataFrame:
    """Add ``row_label``, a 0-based row index that is unaffected by later filters.

    If ``drop`` is given, matching rows are then removed and the remaining rows are renumbered as
    ``reset_label`` without another sort.
    """
    labelled = number_rows(df, order_by, "row_label")
    if drop is None:
        return labelled
    return _number_checkpointed_rows(drop_where(labelled, drop), "reset_label")


def lookup_by_label(
    df: DataFrame, order_by: Sequence[SortKey], labels: Sequence[int]
) -> DataFrame:
    """Return rows whose :func:`row_index` label is in ``labels``. Unknown labels are ignored."""
    row_limit = max([0, *labels]) + 1
    if row_limit <= TOP_K_LABELS:
        labelled = head_rows(df, order_by, row_limit).withColumnRenamed(
            "position", "row_label"
        )
    else:
        labelled = row_index(df, order_by).select("row_label", *quote_all(df.columns))
    return labelled.filter(F.col("row_label").isin(*labels))


def rank_columns(df: DataFrame, key: str, ranks: dict[str, str]) -> DataFrame:
    """Rank rows by each of several columns in descending order. Ties share a rank.

    ``key`` must be unique, and ``ranks`` maps each input column to its output rank column. Missing
    values get a null rank.
    """
    packed = nan_to_null(df).selectExpr("struct(*) AS _row", *quote_all([key, *ranks]))
    numbered = number_rows(
        unpivot(packed, [key, "_row"], list(ranks), "_figure"),
        [Descending("value")],
        "_place",
        first=1,
        section="_figure",
    )
    value_ranks = aggregate(numbered, ["_figure", "value"], "min(_place) AS _rank")
    pivoted = aggregate(
        join_group_stats(numbered, value_ranks, ["_figure", "value"], "left"),
        [key],
        "any_value(_row) AS _row",
        *(
            f"max(if(_figure = {literal(column)}, _rank, NULL)) AS {quote(name)}"
            for column, name in ranks.items()
        ),
    )
    return pivoted.selectExpr("_row.*", *quote_all(ranks.values()))


def number_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    name: str = "position",
) -> DataFrame:
    """Add a 0-based row number within each group, overwriting any existing column ``name``.

    Regular groups use a window function. Skewed groups that are too large for one task are
    range-partitioned and sorted across the cluster instead.
    """
    rows = drop_missing(nan_to_null(df), keys)
    kept_columns = _columns_except(df, name)
    row_number_expr = f"row_number() {over(keys, order_by)} - 1L AS {quote(name)}"
    is_hot = hot_key_filter(df, keys)
    if is_hot is None:
        return rows.selectExpr(*kept_columns, row_number_expr)
    numbered = number_rows(rows.filter(is_hot), [*keys, *order_by], "_place")
    hot_rows = _with_group_start(numbered, keys).selectExpr(
        *kept_columns, f"_place - _start AS {quote(name)}"
    )
    return (
        rows.filter(f"NOT {is_hot}")
        .selectExpr(*kept_columns, row_number_expr)
        .unionByName(hot_rows)
    )


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    peek: str,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group and the lead of column ``peek`` as ``next``.

    Skewed groups are handled as in :func:`number_in_groups`. ``sizes_from`` is an optional
    DataFrame with the same hot keys that is cheaper to scan for skew detection.
    """
    window = over(keys, order_by)
    window_exprs = [
        f"bigint(row_number() {window}) AS position",
        f"lead({quote(peek)}) {window} AS next",
    ]
    is_hot = hot_key_filter(df if sizes_from is None else sizes_from, keys)
    rows = drop_missing(nan_to_null(df), keys)
    kept_columns = _columns_except(df, "position", "next")
    if is_hot is None:
        return rows.selectExpr(*kept_columns, *window_exprs)
    numbered = number_rows(rows.filter(is_hot), [*keys, *order_by], "_place")
    lead_values = numbered.selectExpr(
        *quote_all(keys), "_place - 1 AS _place", f"{quote(peek)} AS _next"
    )
    hot_rows = (
        _with_group_start(numbered, keys)
        .join(lead_values, [*keys, "_place"], "left")
        .selectExpr(*kept_columns, "_place - _start + 1 AS position", "_next AS next")
    )
    return (
        rows.filter(f"NOT {is_hot}")
        .selectExpr(*kept_columns, *window_exprs)
        .unionByName(hot_rows)
    )


def _with_group_start(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_group_stats(
        numbered, aggregate(numbered, keys, "min(_place) AS _start"), keys
    )


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted column names not in ``excluded``, ignoring case as Spark does."""
    return quote_all(
        name for name in df.columns if name.lower() not in map(str.lower, excluded)
    )


def _sort_columns(order_by: Sequence[SortKey]) -> list[Column]:
    return [
        (
            F.expr(quote(key.column)).desc_nulls_last()
            if isinstance(key, Descending)
            else F.expr(quote(key)).asc_nulls_last()
        )
        for key in order_by
    ]


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Range-partition and sort, then checkpoint so the sampled range boundaries cannot change.

    The source partition ID is the final partitioning key. It acts as a salt, so that many rows
    with equal sort keys can be spread across several partitions.
    """
    sort_exprs = _sort_columns(order_by)
    return checkpoint(
        nan_to_null(df)
        .selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*sort_exprs, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_exprs)
    )


def _number_checkpointed_rows(
    checkpointed: DataFrame, name: str, first: int = 0, section: str | None = None
) -> DataFrame:
    """Number checkpointed rows without shuffling them, using collected per-partition counts."""
    segments = aggregate(
        checkpointed.selectExpr(
            "spark_partition_id() AS partition",
            f"{quote(section) if section else 0} AS section",
            f"{_ROW_INDEX_IN_PARTITION} AS place",
        ),
        ["partition", "section"],
        "min(place) AS place",
        "count(*) AS size",
    ).collect()
    partition_sizes = Counter()
    section_sizes = Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment.partition, segment.place)
    ):
        partition_sizes[segment.partition] += segment.size
        section_sizes[segment.section] += segment.size
    sizes = [
        partition_sizes[partition_id]
        for partition_id in range(max(partition_sizes, default=0))
    ]
    partition_offset = item_at(accumulate(sizes, initial=first), "spark_partition_id()")
    row_number_expr = f"{partition_offset} + {_ROW_INDEX_IN_PARTITION}"
    if section and segments:
        section_offsets = dict(
            zip(section_sizes, accumulate(section_sizes.values(), initial=0))
        )
        row_number_expr += f" - {literal_map(section_offsets)}[{quote(section)}]"
    return checkpointed.selectExpr(
        *_columns_except(checkpointed, name), f"{row_number_expr} AS {quote(name)}"
    )
