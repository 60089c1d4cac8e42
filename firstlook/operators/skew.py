"""Skew-aware joins and hot key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from firstlook.functions.sql import is_in, quote, quote_all
from firstlook.storage.scratch import checkpoint_and_measure

# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = 32 * 1024 * 1024

# Keys with more rows than this are considered hot and split across tasks.
HOT_KEY_ROWS = 500_000

# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_ROWS = 100

_MAX_HOT_KEYS = 100_000

_MAX_SKETCH_PARTITIONS = 4096


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges the sketches from all partitions."""
    return df.coalesce(
        max(_MAX_SKETCH_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism)
    )


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a predicate matching keys with too many rows for one task, or None if none are found.

    Keys are counted in a fixed-rate sample, so the error does not grow with table size. The result
    is still an estimate: use it to choose a processing strategy, never to exclude rows.
    """
    key_hash = f"xxhash64({', '.join(quote_all(keys))})"
    fraction = min(_HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS, 1.0)
    counts = (
        df.selectExpr(f"{key_hash} AS key")
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = counts.filter(f"count > {fraction * HOT_KEY_ROWS}").orderBy(
        F.desc("count")
    )
    hot_key_hashes = [row.key for row in hot_key_counts.limit(_MAX_HOT_KEYS).collect()]
    return is_in(key_hash, hot_key_hashes) if hot_key_hashes else None


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group statistics back to ``rows`` with an inner or left join.

    The statistics are checkpointed and measured once. If small enough, they are broadcast to avoid
    shuffling the rows. Otherwise both sides are shuffled and hot keys are salted: their rows are
    spread across all tasks and their statistics are replicated for each salt value.
    """
    group_stats, metrics = checkpoint_and_measure(
        group_stats, size=_size_in_bytes(group_stats)
    )
    if metrics["size"] <= BROADCAST_BYTES:
        return rows.join(F.broadcast(group_stats), list(keys), how)
    is_hot = hot_key_filter(rows, keys)
    if is_hot is None:
        return rows.join(group_stats, list(keys), how)
    n_salts = rows.sparkSession.sparkContext.defaultParallelism
    salted_df = rows.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {n_salts}, 0) AS _salt"
    )
    replicated_stats = group_stats.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_stats, [*keys, "_salt"], how).drop("_salt")


def join_column_stats(
    long_df: DataFrame,
    column_stats: DataFrame,
    by: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Join column statistics to unpivoted values on ``by``, ``column_no`` and ``also``.

    Ungrouped statistics have only a few rows per column, so they are always broadcast.
    """
    keys = [*by, "column_no", *also]
    return (
        join_group_stats(long_df, column_stats, keys)
        if by
        else long_df.join(F.broadcast(column_stats), keys)
    )


def _size_in_bytes(df: DataFrame) -> str:
    """Build an aggregate for total UnsafeRow size: 8 bytes per field plus variable-length data."""
    lengths = [
        f"coalesce(octet_length(string({quote(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = 8 * (len(df.columns) + 1)
    return f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *lengths])}), 0)"
