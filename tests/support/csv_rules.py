"""Pure-Python reference for CSV parsing and validation, built on the standard ``csv`` module."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from firstlook.sources.schemas import Layout

NULL_VALUES = {"", "NA", "N/A", "NaN", "null"}


@dataclass
class Record:
    file_name: str
    record_no: int
    header: list[str]
    fields: list[str]

    def fault(self, layout: Layout) -> tuple[str, str | None] | None:
        """Return the first validation error as (reason, column), or None if the record is valid."""
        if len(self.fields) != len(self.header):
            return "field_count", None
        for name, field in zip(self.header, self.fields):
            if field not in NULL_VALUES and not is_parsable_as(
                field, layout.types[name]
            ):
                return "bad_value", name
        for name, field in zip(self.header, self.fields):
            if field in NULL_VALUES and name in layout.required:
                return "missing_required", name
        return None

    def values(self, layout: Layout) -> dict:
        """Return a valid record's typed values in the layout's column order."""
        converters = {
            "bigint": int,
            "double": float,
            "date": date.fromisoformat,
            "string": str,
        }
        raw_values = dict(zip(self.header, self.fields))
        return {
            name: (
                None
                if raw_values.get(name, "") in NULL_VALUES
                else converters[dtype](raw_values[name])
            )
            for name, dtype in layout.types.items()
        }


def is_parsable_as(field: str, dtype: str) -> bool:
    """Return whether a non-null field can be parsed as ``dtype``."""
    if dtype == "date":
        try:
            return date.fromisoformat(field).isoformat() == field
        except ValueError:
            return False
    patterns = {
        "bigint": r"-?[0-9]{1,18}",
        "double": r"-?[0-9]+(\.[0-9]+)?",
        "string": r"(?s).*",
    }
    return bool(re.fullmatch(patterns[dtype], field))


def read_archive(data_dir: str, name: str) -> dict[str, str]:
    """Read an archive into a mapping of file name to content, sorted by file name."""
    files = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    return dict(sorted((file["file_name"], file["content"]) for file in files))


def parse_csv(file_name: str, content: str) -> tuple[list[str], list[Record]]:
    """Parse a CSV file into its header and records."""
    # Mask lone carriage returns: they are data here, but the csv module treats them as terminators.
    text = re.sub(r"\r(?!\n)", "\0", content.removeprefix("\N{BOM}"))
    header, *rows = [
        [field.replace("\0", "\r") for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    return header, [
        Record(file_name, record_no, header, row) for record_no, row in enumerate(rows)
    ]


def parse_all_records(files: dict[str, str]) -> list[Record]:
    """Parse the records of all files, ordered by file name and record number."""
    return [
        record for name in sorted(files) for record in parse_csv(name, files[name])[1]
    ]


def get_valid_rows(files: dict[str, str], layout: Layout) -> list[dict]:
    """Return valid records with their ``file_name`` and ``record_no``, ordered by those columns."""
    return [
        {
            "file_name": record.file_name,
            "record_no": record.record_no,
            **record.values(layout),
        }
        for record in parse_all_records(files)
        if not record.fault(layout)
    ]


def get_rejected_rows(files: dict[str, str], layout: Layout) -> list[tuple]:
    """Return (file name, record number, reason, column, field count, fields) per invalid record."""
    return [
        (record.file_name, record.record_no, *error, len(record.fields), record.fields)
        for record in parse_all_records(files)
        if (error := record.fault(layout))
    ]
