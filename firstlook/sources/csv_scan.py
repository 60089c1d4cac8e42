"""Read CSV files with schema inference."""

import csv
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.dates import ISO_DAY_PATTERN, regex_full_match
from firstlook.functions.missing import NULL_MARKERS
from firstlook.functions.sql import is_in, literal, quote_all
from firstlook.operators.reshape import aggregate
from firstlook.sources.csv_chunks import folder_chunks, estimate_partition_count
from firstlook.sources.csv_framing import split_header
from firstlook.sources.csv_records import Records, distinct_names, parse_chunks
from firstlook.sources.csv_types import TYPE_PATTERNS
from firstlook.sources.file_names import FILE_NAME_EXPR, skipped_files
from firstlook.sources.schemas import Layout


@dataclass(frozen=True)
class ValueFormat:
    """Null markers and the regex pattern for each data type."""

    missing_words: tuple[str, ...]
    patterns: Mapping[str, str]


# Format used by validated loads: plain decimal numbers and a few null markers.
STRICT_FORMAT = ValueFormat(NULL_MARKERS, TYPE_PATTERNS)

# Number formats and null markers written by spreadsheets, databases and C libraries.
LENIENT_FORMAT = ValueFormat(
    (
        *NULL_MARKERS,
        *(
            "n/a",
            "nan",
            "-NaN",
            "-nan",
            "NULL",
            "None",
            "<NA>",
            "#NA",
            "#N/A",
            "#N/A N/A",
        ),
        *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
    ),
    {
        "bigint": "[+-]?[0-9]+",
        "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
        "date": ISO_DAY_PATTERN,
    },
)

# The bitwise AND of two type bitmasks gives the bitmask of their narrowest common type.
_TYPE_BITS = {"bigint": 0b011, "double": 0b010, "date": 0b100}

_WELL_QUOTED_FIELD = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"(?![^,])'


@dataclass(frozen=True)
class _NativeCsvFiles:
    """Header and type bitmasks of files compatible with Spark's native CSV reader."""

    header: list[str]
    type_bits: list[int | None]


def scan_csv(
    spark: SparkSession,
    path: str,
    layout: Layout | None = None,
    spelling: ValueFormat = LENIENT_FORMAT,
    origin: str | None = "file_name",
    record_no: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder, taking names from headers and inferring types from all values.

    The result has the union of all header columns. If set, ``origin`` and ``record_no`` name
    leading columns for the source file and the record number within it. Duplicate names get a
    suffix, as in ``a.1``. Missing fields are null, and extra fields raise an error. Passing a
    ``layout`` skips type inference; a field that cannot be cast to its type then raises too.

    Spark's native CSV reader is used where possible. It cannot number records, handle differing
    headers or split multiline files, so those cases use :mod:`firstlook.sources.csv_chunks`.
    """
    skipped_files(spark, path)
    native_files = (
        None if record_no else _inspect_files(spark, path, None if layout else spelling)
    )
    fields, names = (
        _read_with_native_csv(spark, path, native_files.header)
        if native_files
        else _read_with_chunk_parser(spark, path)
    )
    value_exprs = {
        name: f"if({is_in(f'_c{index}', spelling.missing_words)}, NULL, _c{index})"
        for index, name in enumerate(names)
    }
    if layout:
        types = layout.types
    else:
        bits = (
            native_files.type_bits
            if native_files
            else _common_type_bits(fields, len(names), spelling)
        )
        types = dict(zip(names, map(_narrowest_type, bits)))
    lineage_columns = {
        name: column for name, column in ((origin, "file"), (record_no, "no")) if name
    }
    cast_exprs = [
        f"CAST({value_exprs.get(name, 'NULL')} AS {data_type})"
        for name, data_type in types.items()
    ]
    output_names = quote_all(distinct_names([*lineage_columns, *types]))
    return fields.selectExpr(
        *map("{} AS {}".format, [*lineage_columns.values(), *cast_exprs], output_names)
    )


def _inspect_files(
    spark: SparkSession, path: str, spelling: ValueFormat | None
) -> _NativeCsvFiles | None:
    """Check whether Spark's native CSV reader can read the files.

    Returns None unless all files have the same header and each line is one well-formed record.
    If ``spelling`` is given, column types are inferred in the same pass.
    """
    lines = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .filter("line != ''")
        .selectExpr(
            "*", f"regexp_replace(line, {literal(_WELL_QUOTED_FIELD)}, '_') AS bare"
        )
    )
    unsupported_pattern = literal(r'["\r\x00]|\A[\x00-\x20]*\z')
    is_unsupported = rf"(bare RLIKE {unsupported_pattern} OR contains(line, '\r') OR NOT is_valid_utf8(line))"
    [first_line] = lines.selectExpr(f"if({is_unsupported}, NULL, line)").first() or [
        None
    ]
    if first_line is None:
        return None
    header = next(csv.reader([first_line]))
    is_header = f"binary(line) = X'{first_line.encode().hex()}'"
    has_extra_fields = (
        f"octet_length(bare) - octet_length(replace(bare, ',', '')) >= {len(header)}"
    )
    indices_to_infer = range(len(header) if spelling else 0)
    if spelling:
        parse_expr = f"""from_csv(line, '{_text_schema(len(header))}', map('escape', '"')) AS fields"""
        field_refs = ", ".join(f"fields._c{index}" for index in indices_to_infer)
        bits = f"transform(array({field_refs}), text -> {_type_bits('text', spelling)})"
        lines = lines.selectExpr("*", parse_expr).selectExpr(
            "*", f"if({is_header}, NULL, {bits}) bits"
        )
    file_summaries = aggregate(
        lines.coalesce(estimate_partition_count(spark, path)),
        ["file"],
        f"""min_by({is_header}, place) AND count_if({is_header}) = 1
            AND NOT bool_or({is_unsupported} OR {has_extra_fields}) AS is_plain""",
        *(f"bit_and(bits[{index}]) AS _c{index}" for index in indices_to_infer),
    )
    common_bits_exprs = (f"bit_and(_c{index})" for index in indices_to_infer)
    [(is_compatible, *type_bits)] = file_summaries.selectExpr(
        "bool_and(is_plain)", *common_bits_exprs
    ).collect()
    return _NativeCsvFiles(header, type_bits) if is_compatible else None


def _read_with_native_csv(
    spark: SparkSession, path: str, header: list[str]
) -> tuple[DataFrame, list[str]]:
    fields = spark.read.csv(path, _text_schema(len(header)), header=True, escape='"')
    with_file_name = fields.selectExpr("*", f"{FILE_NAME_EXPR} AS file")
    return with_file_name.coalesce(
        estimate_partition_count(spark, path)
    ), distinct_names(header)


def _read_with_chunk_parser(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[str]]:
    chunks = folder_chunks(spark, path)
    headers = chunks.mapInArrow(_extract_headers, "names array<string>").selectExpr(
        "posexplode(names)"
    )
    column_positions = (
        aggregate(headers, ["col"], "min(pos) AS pos").select("pos", "col").collect()
    )
    names = [name for _, name in sorted(column_positions)]
    schema = ", ".join(
        filter(None, ["file string, no bigint", _text_schema(len(names))])
    )
    return chunks.mapInArrow(partial(_parse_fields, names), schema), names


def _common_type_bits(
    fields: DataFrame, n_columns: int, spelling: ValueFormat
) -> list[int | None]:
    """Compute the common type bitmask of each column's values in a single aggregation."""
    if not n_columns:
        return []
    field_refs = ", ".join(f"_c{index}" for index in range(n_columns))
    unpivoted = fields.selectExpr(f"posexplode(array({field_refs})) AS (place, text)")
    common_bits = aggregate(
        unpivoted, ["place"], f"bit_and({_type_bits('text', spelling)})"
    ).collect()
    return list(map(dict(common_bits).get, range(n_columns)))


def _type_bits(value_expr: str, spelling: ValueFormat) -> str:
    """Build a SQL expression for the bitmask of a value's narrowest type, or null if missing."""
    conditions = {
        data_type: regex_full_match(value_expr, pattern)
        for data_type, pattern in spelling.patterns.items()
    }
    conditions["bigint"] += f" AND try_cast({value_expr} AS BIGINT) IS NOT NULL"
    is_missing = f"{value_expr} IS NULL OR {is_in(value_expr, spelling.missing_words)}"
    when_clauses = " ".join(
        f"WHEN {conditions[data_type]} THEN {bits}"
        for data_type, bits in _TYPE_BITS.items()
    )
    return f"CASE WHEN {is_missing} THEN NULL {when_clauses} ELSE 0 END"


def _narrowest_type(bits: int | None) -> str:
    """Return the data type for a bitmask. An all-null column defaults to 'double'."""
    return (
        {mask: data_type for data_type, mask in _TYPE_BITS.items()} | {None: "double"}
    ).get(bits, "string")


def _text_schema(n_columns: int) -> str:
    return ", ".join(f"_c{index} string" for index in range(n_columns))


def _extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [split_header(content.as_py())[0] for content in batch["content"]]
        header_batch = batch.drop_columns("content").append_column(
            "content", pa.array(lines)
        )
        names = pa.array(Records(header_batch).headers, pa.list_(pa.string()))
        yield pa.record_batch(
            {"names": names.filter([bool(line.strip()) for line in lines])}
        )


def _parse_fields(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in parse_chunks(batches):
        file_names = records.file_names.take(records.chunk)
        for index in (records.n_fields > records.header_size).nonzero()[0][:1]:
            record_no = records.record_no[index]
            raise ValueError(
                f"too many fields in record {record_no} of {file_names[index]}"
            )
        columns = {
            f"_c{i}": records.fields_at(records.places(name))
            for i, name in enumerate(names)
        }
        yield pa.record_batch({"file": file_names, "no": records.record_no, **columns})
