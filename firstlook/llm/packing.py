"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each iteration places many chunks at once, longest first:

1. Range-partition and sort the pending chunks together with the gaps (remaining capacity) of all
   open sequences, by descending size.
2. Compute a prefix sum, the *depth*, in that order: a gap adds its slots and a chunk subtracts one.
   Each task scans its own partition, and the per-partition totals combine the results.
3. Match each chunk to the most recent slot at the same depth. That is its successor, the smallest
   gap that fits. Chunks competing for a gap have different depths, so conflicts resolve by rank:
   the first gets the gap, and the others get the next larger ones.
4. Open new sequences for the longest unmatched chunks. Shorter ones stay pending to fill them.
5. Update the gaps.

Every iteration completes at least one *size class*: the chunks with the same ``capacity // size``.
The number of iterations therefore depends on the capacity, not the data volume. With 4,096 tokens
it is usually below ten, and always below fifty.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.sql import CUMULATIVE_FRAME, item_at, literal_map, quote
from firstlook.llm.arrays import to_binary, concat_ranges, split_batches
from firstlook.llm.tables import select_id_and_text, limit_arrow_batch_size
from firstlook.llm.tokens import BATCH_BYTES, SharedTokenizer
from firstlook.operators.reshape import aggregate, union_all
from firstlook.storage.scratch import checkpoint, checkpoint_and_measure

# Several size classes may open sequences in one iteration if that wastes at most this fraction of
# all sequences. Classes from _FIRST_FINE_CLASS onward leave negligible gaps, which are not counted.
_WASTE_TOLERANCE = 0.005
_FIRST_FINE_CLASS = 32


def chunk_documents(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only documents exceeding ``capacity``.

    Returns one row per chunk: ``doc_id``, zero-based index ``piece``, ``start`` offset in the
    document, ``length`` and binary-encoded ``ids``. Null or empty text yields one chunk containing
    only the end id. Each row is chunked independently, even if its id is null or duplicated. Other
    columns are ignored.
    """
    chunk_fn = partial(
        _chunk_batches,
        SharedTokenizer(documents.sparkSession, tokenizer),
        capacity,
        end_id,
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return limit_arrow_batch_size(select_id_and_text(documents)).mapInArrow(
        chunk_fn, schema
    )


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Sequence ids are not
    consecutive. Duplicate rows are all placed, and ties on length follow input order. Rows whose
    length is null, below 1 or above the capacity get null in both columns. Existing columns with
    those two names are replaced, and all others are preserved. Empty input returns no rows.
    """
    is_valid_length = f"length BETWEEN 1 AND {capacity}"
    indexed_chunks, pending_stats = checkpoint_and_measure(
        chunks.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "monotonically_increasing_id() AS id",
            f"if({is_valid_length}, bigint(length), NULL) AS size",
        ),
        longest="max(size)",
    )
    entries = indexed_chunks.filter("size IS NOT NULL").selectExpr(
        "id", "size", "-1L AS slots"
    )
    placements = [
        indexed_chunks.selectExpr("id", "id AS sequence_id", "size AS offset").limit(0)
    ]
    n_sequences = 0
    while pending_stats["longest"] is not None:
        assignments, n_sequences = _place(
            entries, capacity, pending_stats["longest"], n_sequences
        )
        pending_size_expr = "if(sequence_id IS NULL, size, NULL)"
        assignments, pending_stats = checkpoint_and_measure(
            assignments,
            longest=f"max({pending_size_expr})",
            shortest=f"min({pending_size_expr})",
        )
        placed = assignments.filter("size > 0 AND sequence_id IS NOT NULL")
        placements.append(placed.select("id", "sequence_id", "offset"))
        if pending_stats["longest"] is not None:
            entries = _build_next_entries(
                assignments, pending_stats["longest"], pending_stats["shortest"]
            )
    columns = [
        f"row.{quote(name)}" for name in indexed_chunks.schema["row"].dataType.names
    ]
    joined = indexed_chunks.join(union_all(placements), "id", "left")
    return joined.select(*columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` and chunk offsets in ``pieces``."""
    members_expr = (
        "array_sort(collect_list(struct(offset, doc_id, piece, ids))) AS members"
    )
    return aggregate(
        packed, ["sequence_id"], "sum(length) AS n_tokens", members_expr
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(members.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
        "transform(members, each -> struct(each.doc_id, each.piece, each.offset)) AS pieces",
    )


def _place(
    entries: DataFrame, capacity: int, max_length: int, n_sequences: int
) -> tuple[DataFrame, int]:
    """Run one packing iteration.

    Each entry is either a chunk (``slots`` is -1) or an open sequence (``size`` is its gap).
    """
    sort_keys = [F.desc("size"), F.desc("slots"), "id"]
    with_depth = checkpoint(
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            _compute_running_depth, "id bigint, size bigint, slots bigint, depth bigint"
        )
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            f"if(slots < 0, {capacity} div size, NULL) AS per_sequence",
        )
    )
    depth_offsets, min_depths = _merge_partition_depths(with_depth)
    with_depth = with_depth.withColumn(
        "depth", F.expr(f"depth + {item_at(depth_offsets, 'part')}")
    )
    new_sequence_expr, n_sequences = _allocate_sequences(
        min_depths, capacity // (2 * max_length // 3 + 1), n_sequences
    )
    matched = _match_chunks_to_gaps(with_depth, min(min_depths.values())).selectExpr(
        "id",
        "size",
        f"coalesce(gap.id, {new_sequence_expr}) AS sequence_id",
        f"coalesce(gap.size, {capacity}) AS room",
    )
    gaps = with_depth.filter("slots > 0").selectExpr(
        "id", "0L AS size", "id AS sequence_id", "size AS room"
    )
    return _update_gaps(matched.unionByName(gaps), capacity), n_sequences


def _compute_running_depth(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    depth = 0
    for batch in filter(len, batches):
        depths = depth + np.cumsum(batch["slots"].to_numpy())
        depth = depths[-1]
        yield batch.append_column("depth", pa.array(depths))


def _merge_partition_depths(entries: DataFrame) -> tuple[list[int], dict[int, int]]:
    """Return the starting depth of each partition and the minimum depth of each size class."""
    summary = aggregate(
        entries, ["part", "per_sequence"], "sum(slots) AS slots", "min(depth) AS depth"
    ).collect()
    totals = Counter()
    for row in summary:
        totals[row.part] += row.slots
    depth_offsets = list(
        accumulate((totals[part] for part in range(max(totals))), initial=0)
    )
    min_depths = {}
    for row in summary:
        if row.per_sequence is not None:
            depth = depth_offsets[row.part] + row.depth
            min_depths[row.per_sequence] = min(
                depth, min_depths.get(row.per_sequence, depth)
            )
    return depth_offsets, min_depths


def _match_chunks_to_gaps(entries: DataFrame, min_depth: int) -> DataFrame:
    """Return each chunk with its matched ``gap``, or else its ``rank`` among unmatched chunks.

    Slots and chunks alternate within a level, so each level has at most two rows per size.
    """
    levels_expr = f"if(slots < 0, array(depth), sequence(greatest(depth - slots, {min_depth}), depth - 1))"
    return (
        entries.filter(f"slots < 0 OR depth > {min_depth}")
        .selectExpr(
            "id", "size", "slots", "per_sequence", f"explode({levels_expr}) AS level"
        )
        .selectExpr(
            "*",
            "lag(struct(id, size)) OVER (PARTITION BY level ORDER BY size DESC, slots DESC) AS gap",
            "-1 - level AS rank",
        )
        .filter("slots < 0")
    )


def _allocate_sequences(
    min_depths: dict[int, int], last_class: int, n_sequences: int
) -> tuple[str, int]:
    """Return a SQL expression for an unmatched chunk's sequence id, and the new sequence count.

    Unmatched chunks fill new sequences in rank order. Each size class first fills the last sequence
    of the previous class. The class with the longest chunks always opens sequences. Later classes,
    up to ``last_class``, do too, unless their chunks are needed to fill the newly created gaps.
    """
    classes = sorted(min_depths)
    ranks = accumulate(
        (-min_depths[per_sequence] for per_sequence in classes), max, initial=0
    )
    unmatched_counts = dict(
        zip(classes, (stop - start for start, stop in pairwise(ranks)))
    )
    first_rank = {}
    first_sequence = {}
    next_rank = 0
    new_gap_volume = 0
    for per_sequence in classes:
        filler_volume = sum(
            unmatched_counts[size_class] / (size_class + 1)
            for size_class in classes
            if size_class > per_sequence
        )
        exceeds_tolerance = (
            new_gap_volume - filler_volume > _WASTE_TOLERANCE * n_sequences
        )
        if exceeds_tolerance or per_sequence > last_class:
            break
        first_rank[per_sequence], first_sequence[per_sequence] = next_rank, n_sequences
        n_opened = math.ceil(
            max(-min_depths[per_sequence] - next_rank, 0) / per_sequence
        )
        next_rank = next_rank + n_opened * per_sequence
        n_sequences = n_sequences + n_opened
        if per_sequence < _FIRST_FINE_CLASS:
            new_gap_volume += n_opened / (per_sequence + 1)
    class_rank_expr = f"(rank - {literal_map(first_rank)}[per_sequence])"
    sequence_index_expr = (
        f"if({class_rank_expr} < 0, -1, {class_rank_expr} div per_sequence)"
    )
    return (
        f"{literal_map(first_sequence)}[per_sequence] + {sequence_index_expr}",
        n_sequences,
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Set ``offset`` on each placed chunk and the ``free`` capacity on each sequence's last row."""
    # Give each pending chunk its own partition key to avoid skewing them all into one task.
    keyed = matched.selectExpr("*", "coalesce(sequence_id, -1 - id) AS owner")
    window_spec = "PARTITION BY owner ORDER BY size DESC, id"
    return keyed.selectExpr(
        "*",
        f"room - sum(size) OVER ({window_spec} {CUMULATIVE_FRAME}) AS free",
        f"lead(id) OVER ({window_spec}) IS NULL AS is_last",
    ).selectExpr(
        "id",
        "size",
        "sequence_id",
        f"{capacity} - free - size AS offset",
        "if(is_last, free, 0) AS free",
    )


def _build_next_entries(
    assignments: DataFrame, max_length: int, min_length: int
) -> DataFrame:
    """Return pending chunks and usable gaps. A gap has one slot per chunk guaranteed to fit."""
    return assignments.filter(
        f"sequence_id IS NULL OR free >= {min_length}"
    ).selectExpr(
        "coalesce(sequence_id, id) AS id",
        "if(sequence_id IS NULL, size, free) AS size",
        f"if(sequence_id IS NULL, -1L, greatest(free div {max_length}, 1)) AS slots",
    )


def _chunk_batches(
    tokenizer: SharedTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        ids, bounds = tokenizer.encoder().encode(batch["text"], end_id)
        chunk_counts = -(-np.diff(bounds) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_bounds = np.append(
            bounds[doc_indices] + chunk_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_bounds),
                "ids": to_binary(ids, chunk_bounds),
            }
        )
