"""Read CSV files of any size in parallel, without shuffling their content.

Spark splits a file at line boundaries, which may fall inside a quoted field. A task cannot detect
this on its own, so a first pass counts the records in each *segment* of lines for every possible
quote state. The driver scans these counts, about one row per task, to resolve each segment's quote
state and record offset. A second pass then chunks the segments locally, and only records that span
segments are shuffled. Both passes stream a segment as *line batches*, one Arrow batch at a time,
and never materialise it in full.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from firstlook.functions.sql import is_in
from firstlook.operators.reshape import aggregate
from firstlook.sources import csv_framing as framing
from firstlook.sources.file_names import FILE_NAME_EXPR

CHUNK_SCHEMA = "file_name string, first_record_no bigint, content binary"

# Whether a segment starts inside a quoted field, and whether a later segment would close one.
_QUOTE_STATES = list(product([False, True], repeat=2))

_SUMMARY_SCHEMA = (
    "path string, place array<bigint>, header binary, closes boolean, "
    "n_records array<bigint>, ends_inside array<boolean>"
)


class _Segment(NamedTuple):
    """Consecutive lines. ``place`` is (input split start, split length, index within the split)."""

    path: str
    file_name: str
    place: tuple[int, int, int]
    runs: Iterator[bytes]


class _RecordCounts(NamedTuple):
    """A line batch's closing-quote flag, plus its record count and end state per quote state."""

    closes: bool
    n_records: Sequence[int]
    ends_inside: Sequence[bool]


class _ReadPlan(NamedTuple):
    """Read parameters for a segment. ``record_no`` identifies the first record starting in it."""

    header: bytes
    record_no: int
    starts_inside: bool
    ends_inside: bool


def chunks_from_lines(
    source: DataFrame, piece_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Build chunks from files read by Spark's text source. The first pass runs eagerly."""
    lines = source.selectExpr(
        "_metadata.file_path AS path",
        f"{FILE_NAME_EXPR} AS file_name",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "binary(value) AS line",
    )
    summaries = lines.mapInArrow(
        partial(_summarise_segments, piece_bytes), _SUMMARY_SCHEMA
    ).collect()
    plans = {}
    for _, file_summaries in groupby(sorted(summaries), lambda summary: summary.path):
        plans.update(_build_read_plans(list(file_summaries)))
    broadcast_plans = source.sparkSession.sparkContext.broadcast(plans)
    chunks = lines.mapInArrow(
        partial(_chunk_segments, broadcast_plans, piece_bytes, chunk_bytes),
        CHUNK_SCHEMA,
    )
    splits_with_fragments = {
        f"{position[0]} {path}"
        for (path, position), plan in plans.items()
        if plan.starts_inside or plan.ends_inside
    }
    if splits_with_fragments:
        # Filtering on the path alone would prune files and change how Spark splits the rest.
        fragments = lines.filter(
            is_in("concat_ws(' ', start, path)", splits_with_fragments)
        ).mapInArrow(
            partial(_extract_record_fragments, broadcast_plans, piece_bytes),
            f"{CHUNK_SCHEMA}, path string, place array<bigint>",
        )
        sorted_content = "sort_array(collect_list(struct(place, content))).content"
        concat_expr = f"aggregate({sorted_content}, X'', (so_far, next) -> concat(so_far, next)) AS content"
        reassembled = aggregate(
            fragments, ["path", "file_name", "first_record_no"], concat_expr
        )
        chunks = chunks.unionByName(reassembled.drop("path"))
    return chunks


def records_to_chunks(
    file_name: str,
    header: bytes,
    record_no: int,
    records: Iterable[bytes],
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield complete records in chunks of about ``chunk_bytes``, or just the header if empty."""
    bodies = chain.from_iterable(
        framing.chunk_records(text, chunk_bytes) for text in records
    )
    for body in chain([next(bodies, b"")], bodies):
        chunk = {
            "file_name": file_name,
            "first_record_no": record_no,
            "content": header + body,
        }
        yield pa.RecordBatch.from_pylist([chunk])
        record_no += framing.count_records(body)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[_Segment]:
    for (path, file_name, *position), line_batches in groupby(
        _iter_line_batches(batches, piece_bytes), lambda item: item[0]
    ):
        yield _Segment(
            path, file_name, tuple(position), (text for _, text in line_batches)
        )


def _iter_line_batches(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield (segment key, lines) pairs. Keys are independent of Arrow batch boundaries."""
    previous_split, offset = None, 0
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in ("path", "start")
        ]
        for start, stop in pairwise([0, *np.union1d(*run_ends).tolist()]):
            current_split = tuple(
                column[start].as_py() for column in batch.columns[:-1]
            )
            lines = batch["line"][start:stop]
            lengths = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
            offsets = lengths.cumsum() + (
                offset if current_split == previous_split else 0
            )
            segment_ids, segment_starts = np.unique(
                (offsets - lengths) // piece_bytes, return_index=True
            )
            for segment_id, (first, end) in zip(
                segment_ids.tolist(), pairwise([*segment_starts, len(lines)])
            ):
                yield (*current_split, segment_id), b"\n".join(
                    [*lines[first:end].to_pylist(), b""]
                )
            previous_split = current_split
            offset = offsets[-1]


def _summarise_segments(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, _, position, line_batches in _iter_segments(batches, piece_bytes):
        header = b""
        if position[0] == position[2] == 0:
            header, records = _extract_header(
                _iter_complete_records(line_batches, False, False)
            )
            line_batches = chain([header], records)
        counts = [
            _RecordCounts(
                framing.closes_quote(lines),
                *zip(
                    *(_count_started_records(lines, *state) for state in _QUOTE_STATES)
                ),
            )
            for lines in line_batches
        ]
        n_records, ends_in_quotes = zip(
            *(_accumulate_counts(counts, *state)[-1] for state in _QUOTE_STATES)
        )
        summary = {
            "path": path,
            "place": position,
            "header": header,
            "closes": any(entry.closes for entry in counts),
            "n_records": n_records,
            "ends_inside": ends_in_quotes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _count_started_records(
    lines: bytes, starts_in_quotes: bool, closes_later: bool
) -> tuple[int, bool]:
    split = framing.split_lines(lines, starts_in_quotes, closes_later)
    return framing.count_records(split.whole) + bool(split.tail), split.ends_inside


def _accumulate_counts(
    counts: Sequence[_RecordCounts | Row], in_quotes: bool, closes_later: bool
) -> list[tuple[int, bool]]:
    """Return the running (records started, in quotes) state, initially and after each entry."""
    last_closing_index = max(
        (index for index, entry in enumerate(counts) if entry.closes), default=0
    )
    states, n_records = [(0, in_quotes)], 0
    for index, entry in enumerate(counts):
        state_index = _QUOTE_STATES.index(
            (in_quotes, closes_later or index < last_closing_index)
        )
        n_records = n_records + entry.n_records[state_index]
        in_quotes = entry.ends_inside[state_index]
        states.append((n_records, in_quotes))
    return states


def _iter_complete_records(
    line_batches: Iterator[bytes], starts_in_quotes: bool, closes_later: bool
) -> Iterator[bytes]:
    return (
        split.whole
        for split in framing.split_line_batches(
            line_batches, starts_in_quotes, closes_later
        )
    )


def _extract_header(records: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    header, body = framing.split_header(next(filter(framing.lines_of, records), b""))
    return header, chain([body], records)


def _build_read_plans(summaries: list[Row]) -> Iterator[tuple[tuple, _ReadPlan]]:
    header = bytes(summaries[0].header)
    states = _accumulate_counts(summaries, False, False)
    for summary, (count_before, starts_in_quotes), (count_after, ends_in_quotes) in zip(
        summaries, states, states[1:]
    ):
        yield (summary.path, tuple(summary.place)), _ReadPlan(
            header, count_before - 1, starts_in_quotes, ends_in_quotes
        )
        if count_after - ends_in_quotes < 1 and len(summaries) > 1:
            raise ValueError(
                f"the header of {summary.path} does not end within its first block"
            )


def _iter_planned_segments(
    plans: Broadcast, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[_Segment, _ReadPlan]]:
    for segment in _iter_segments(batches, piece_bytes):
        if (segment.path, segment.place) not in plans.value:
            raise RuntimeError(
                f"{segment.path} has changed, or Spark now splits it differently; on a cluster that "
                "changes its size, set spark.sql.files.minPartitionNum"
            )
        yield segment, plans.value[segment.path, segment.place]


def _chunk_segments(
    plans: Broadcast,
    piece_bytes: int,
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment, plan in _iter_planned_segments(plans, piece_bytes, batches):
        records = _iter_complete_records(
            segment.runs, plan.starts_inside, plan.ends_inside
        )
        record_no = plan.record_no
        if record_no < 0:
            record_no = 0
            records = _extract_header(records)[1]
        yield from records_to_chunks(
            segment.file_name, plan.header, record_no, records, chunk_bytes
        )


def _extract_record_fragments(
    plans: Broadcast, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield fragments of records that span segments, keyed by record number.

    The first fragment of each record is prefixed with the header.
    """
    for segment, plan in _iter_planned_segments(plans, piece_bytes, batches):
        if not (plan.starts_inside or plan.ends_inside):
            continue
        fragments, n_complete = {}, 0
        for split in framing.split_line_batches(
            segment.runs, plan.starts_inside, plan.ends_inside
        ):
            n_complete += framing.count_records(split.whole)
            if split.head:
                fragments[plan.record_no - 1] = split.head
            if split.tail:
                fragments[plan.record_no + n_complete] = plan.header + split.tail
        for record_no, content in fragments.items():
            chunk = {
                "file_name": segment.file_name,
                "first_record_no": record_no,
                "content": content,
            }
            yield pa.RecordBatch.from_pylist(
                [chunk | {"path": segment.path, "place": segment.place}]
            )
