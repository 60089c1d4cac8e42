"""Validate CSV records against a declared layout and classify them as valid or rejected.

A record is valid if it has as many fields as its file's header, every field is missing or matches
its declared type, and no required field is missing. Fields are mapped to columns using each file's
own header. Columns that the layout does not declare are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.functions.sql import quote_all
from firstlook.sources.csv_records import Records, parse_chunks, missing_to_null
from firstlook.sources.csv_types import ARROW_TYPES, matches_type
from firstlook.sources.schemas import Layout

# Reject reasons in priority order. Only the first that applies is reported.
REJECT_REASONS = ("field_count", "bad_value", "missing_required")

IS_REJECTED = "reason IS NOT NULL"

_LINEAGE_FIELDS = {"file_name": "string", "record_no": "bigint"}
_VALIDATION_FIELDS = {
    "reason": "string",
    "column_name": "string",
    "n_fields": "bigint",
    "fields": "array<string>",
}

VALIDATION_COLUMNS = (*_LINEAGE_FIELDS, *_VALIDATION_FIELDS)


def checked_records(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Validate all records in a single pass.

    The result has the columns of both :func:`get_validation_results` and :func:`get_valid_records`.
    A rejected record's typed columns are null. ``header_size`` is the file header's column count.
    """
    output_layout = layout.after(
        **_LINEAGE_FIELDS, **_VALIDATION_FIELDS, header_size="bigint"
    )

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in parse_chunks(batches):
            validation = _ValidationResult(records, layout)
            record_indices = np.arange(len(records.chunk))
            valid_indices = pa.array(record_indices, mask=~validation.is_good)
            columns = [
                records.file_names.take(records.chunk),
                records.record_no,
                _take_with_nulls(
                    pa.array(REJECT_REASONS), validation.reason, validation.is_good
                ),
                _take_with_nulls(
                    pa.array(layout.columns), validation.column, validation.column < 0
                ),
                records.n_fields,
                _take_with_nulls(records.fields, record_indices, validation.is_good),
                records.header_size,
                *(
                    values.take(valid_indices).cast(ARROW_TYPES[data_type])
                    for values, data_type in zip(
                        validation.texts, layout.types.values()
                    )
                ),
            ]
            yield pa.record_batch(columns, output_layout.columns)

    return chunks.mapInArrow(validate_batches, output_layout.ddl)


def get_valid_records(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Return valid records as typed columns, preceded by ``file_name`` and ``record_no``."""
    valid_records = checked_records(chunks, layout).filter(f"NOT {IS_REJECTED}")
    return valid_records.select(*quote_all(get_valid_record_columns(layout)))


def get_valid_record_columns(layout: Layout, *extra_columns: str) -> list[str]:
    """Return the columns to select from :func:`checked_records` for a table of valid records."""
    return [*_LINEAGE_FIELDS, *extra_columns, *layout.columns]


def get_validation_results(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Return one validation result per record, with ``file_name``, ``record_no`` and ``n_fields``.

    A rejected record also has its ``reason``, its raw ``fields`` and, unless the reason is
    ``field_count``, the ``column_name`` of the leftmost field that failed the check.
    """
    return checked_records(chunks, layout).select(*VALIDATION_COLUMNS)


class _ValidationResult:
    """Each declared column's string values (``texts``) and each record's first validation error.

    ``reason`` is an index into ``REJECT_REASONS``. ``column`` is an index into the layout, or -1.
    """

    def __init__(self, records: Records, layout: Layout) -> None:
        bad_field_count, bad_value, missing_required, no_error = range(
            len(REJECT_REASONS) + 1
        )
        self.reason = np.where(
            records.n_fields == records.header_size, no_error, bad_field_count
        )
        self.column = np.full(len(self.reason), -1)
        self._place = np.full(len(self.reason), -1)
        self.texts = []
        for column_index, (name, data_type) in enumerate(layout.types.items()):
            positions = records.places(name)
            values = missing_to_null(records.fields_at(positions))
            self.texts.append(values)
            self._note(
                ~matches_type(values, data_type), bad_value, column_index, positions
            )
            if name in layout.required:
                self._note(
                    values.is_null().to_numpy(zero_copy_only=False),
                    missing_required,
                    column_index,
                    positions,
                )
        self.is_good = self.reason == no_error

    def _note(
        self,
        is_invalid: np.ndarray,
        reason: int,
        column_index: int,
        positions: np.ndarray,
    ) -> None:
        takes_priority = (reason < self.reason) | (
            (reason == self.reason) & (positions < self._place)
        )
        indices = np.flatnonzero(is_invalid & takes_priority)
        self.reason[indices], self.column[indices], self._place[indices] = (
            reason,
            column_index,
            positions[indices],
        )


def _take_with_nulls(
    values: pa.Array, indices: np.ndarray, is_null: np.ndarray
) -> pa.Array:
    return values.take(pa.array(indices, mask=is_null))
