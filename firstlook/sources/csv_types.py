"""Type matching rules for validated loads, and per-file type inference."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firstlook.functions.dates import ISO_DAY_PATTERN
from firstlook.operators.reshape import aggregate
from firstlook.sources.csv_records import Records, parse_chunks, missing_to_null

# Pattern a field must match for each type, narrowest type first. Any value is a valid "string".
TYPE_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": ISO_DAY_PATTERN,
}

ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "date": "date32",
    "string": "string",
}

_TYPE_COUNTS_SCHEMA = ", ".join(
    ["file_name string", "column_name string"]
    + [
        f"{name} bigint"
        for name in ("position", "n_fields", "n_present", *TYPE_PATTERNS)
    ]
)

_INFERRED_TYPE = """CASE sum(n_present) WHEN 0 THEN 'double'
                                        WHEN sum(bigint) THEN 'bigint'
                                        WHEN sum(bigint) + sum(double) THEN 'double'
                                        WHEN sum(date) THEN 'date'
                                        ELSE 'string' END AS inferred_type"""


def infer_file_types(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type matching all non-null values, one row per file and header column.

    Records whose field count differs from their header's are excluded. An all-null column
    defaults to 'double', since it has no values to infer from.
    """

    def count_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_field_types, parse_chunks(batches))

    return aggregate(
        chunks.mapInArrow(count_types, _TYPE_COUNTS_SCHEMA),
        ["file_name", "column_name", "position"],
        _INFERRED_TYPE,
        "sum(n_present) AS n_present",
        "sum(n_fields - n_present) AS n_missing",
    )


def matches_type(values: pa.StringArray, data_type: str) -> np.ndarray:
    """Return a boolean mask of the values that are null or can be parsed as ``data_type``."""
    if data_type == "string":
        return np.ones(len(values), bool)
    # Fast path: most fields are short digit strings, several times cheaper to check without regex.
    is_short_integer = pc.and_(
        pc.ascii_is_decimal(values), pc.less_equal(pc.binary_length(values), 18)
    )
    is_match = np.array(pc.and_(is_short_integer, data_type != "date").fill_null(True))
    pattern = rf"\A(?:{TYPE_PATTERNS[data_type]})\z"
    is_match[~is_match] = pc.match_substring_regex(values.filter(~is_match), pattern)
    return is_match


def _count_field_types(records: Records) -> pa.RecordBatch:
    """Count fields by their narrowest matching type, one row per chunk and header column."""
    is_well_formed = records.n_fields == records.header_size
    headers = pa.array(records.headers, pa.list_(pa.string()))
    header_offsets = headers.offsets.to_numpy()
    chunk_indices = headers.value_parent_indices().to_numpy()
    fields = records.fields.filter(is_well_formed)
    # Map each field to its column's index in the flattened headers.
    index_offsets = (
        header_offsets[records.chunk[is_well_formed]] - fields.offsets.to_numpy()[:-1]
    )
    column_indices = np.arange(len(fields.values)) + np.repeat(
        index_offsets, records.n_fields[is_well_formed]
    )
    values = missing_to_null(fields.values)

    def count_by_column(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(chunk_indices))

    is_unmatched = values.is_valid().to_numpy(zero_copy_only=False)
    counts = {
        "n_fields": count_by_column(column_indices),
        "n_present": count_by_column(column_indices[is_unmatched]),
    }
    for data_type in TYPE_PATTERNS:
        values = values.filter(is_unmatched)
        column_indices = column_indices[is_unmatched]
        is_unmatched = ~matches_type(values, data_type)
        counts[data_type] = count_by_column(column_indices[~is_unmatched])
    return pa.record_batch(
        {
            "file_name": records.file_names.take(chunk_indices),
            "column_name": headers.values,
            "position": np.arange(len(chunk_indices)) - header_offsets[chunk_indices],
            **counts,
        }
    )
