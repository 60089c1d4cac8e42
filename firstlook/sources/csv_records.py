"""Parse a task's CSV chunks into records and fields, as Arrow arrays.

Validation needs per-file headers, record numbers and field counts. Spark's native CSV reader
applies one header to all files, and neither numbers records nor counts their fields.

Parsing rules: a leading byte order mark is ignored; records end with LF or CRLF; empty lines are
skipped; a double-quoted field may contain commas, line breaks and doubled quotes; whitespace is
preserved; input must be UTF-8.
"""

import codecs
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstlook.functions.missing import NULL_MARKERS
from firstlook.sources.csv_framing import QUOTED_FIELD, lines_of

# Parse chunks in batches of about this size to amortise the overhead across small files.
_BATCH_BYTES = 4 * 1024 * 1024

# Sentinel bytes that never occur in UTF-8, so they cannot collide with the data.
_QUOTED = b"\xfd"
_NEXT_FIELD = b"\xfe"
_NEXT_RECORD = b"\xff"


class Records:
    """Records parsed from a batch of chunks.

    ``file_names`` and ``headers`` have one entry per chunk. ``chunk`` (an index into those),
    ``record_no``, ``fields``, ``n_fields`` and ``header_size`` have one entry per record.
    """

    def __init__(self, chunks: pa.RecordBatch) -> None:
        marked_chunks = [
            _mark_delimiters(_ensure_utf8(row["file_name"], row["content"]))
            for row in chunks.to_pylist()
        ]
        lines = pc.split_pattern(pa.array(marked_chunks, pa.binary()), _NEXT_RECORD)
        fields = pc.split_pattern(lines.values, _NEXT_FIELD).cast(pa.list_(pa.string()))
        header_indices = lines.offsets.to_numpy()[:-1]
        record_indices = np.delete(np.arange(len(fields)), header_indices)

        self.file_names = chunks["file_name"]
        self.headers = list(
            map(distinct_names, fields.take(header_indices).to_pylist())
        )
        self.chunk = lines.value_parent_indices().to_numpy()[record_indices]
        record_no_offsets = chunks["first_record_no"].to_numpy() - header_indices - 1
        self.record_no = record_indices + record_no_offsets[self.chunk]
        self.fields = fields.take(record_indices)
        self.n_fields = self.fields.value_lengths().to_numpy().astype(np.int64)
        self.header_size = np.array(list(map(len, self.headers)), np.int64)[self.chunk]

    def places(self, column: str) -> np.ndarray:
        """Return the position of ``column`` in each record's header, or -1 if absent."""
        positions = [
            header.index(column) if column in header else -1 for header in self.headers
        ]
        return np.array(positions)[self.chunk]

    def fields_at(self, positions: np.ndarray) -> pa.StringArray:
        """Return each record's field at the given position, or null if out of range."""
        is_out_of_range = (positions < 0) | (positions >= self.n_fields)
        indices = pa.array(
            self.fields.offsets.to_numpy()[:-1] + positions, mask=is_out_of_range
        )
        return self.fields.values.take(indices)


def parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Parse a task's chunks into records, a few megabytes at a time."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["content"]).to_numpy()) // _BATCH_BYTES
        )
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield Records(batch.slice(start, size))


def missing_to_null(values: pa.StringArray) -> pa.StringArray:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return pc.if_else(pc.is_in(values, pa.array(NULL_MARKERS)), None, values)


def distinct_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate column names with ``.1``, ``.2``, etc., ignoring case as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def _ensure_utf8(file_name: str, content: bytes) -> bytes:
    try:
        content.decode()
    except UnicodeDecodeError as error:
        raise ValueError(f"{file_name} is not UTF-8 text") from error
    return content


def _mark_delimiters(content: bytes) -> bytes:
    """Unquote fields and replace field and record delimiters with sentinel bytes."""
    parts = QUOTED_FIELD.split(content.removeprefix(codecs.BOM_UTF8))
    unquoted = _NEXT_RECORD.join(lines_of(_QUOTED.join(parts[::2]))).replace(
        b",", _NEXT_FIELD
    )
    parts[::2] = unquoted.split(_QUOTED)
    parts[1::2] = [quoted.replace(b'""', b'"') for quoted in parts[1::2]]
    return b"".join(parts)
