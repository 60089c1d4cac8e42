"""Load folders of raw CSV files into typed tables, quarantining invalid records."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.sql import literal
from firstlook.operators.ordering import last_per_key
from firstlook.operators.reshape import aggregate, union_labelled
from firstlook.sources import schemas
from firstlook.sources.csv_chunks import folder_chunks, estimate_partition_count
from firstlook.sources.csv_validation import (
    IS_REJECTED,
    VALIDATION_COLUMNS,
    checked_records,
    get_valid_record_columns,
    get_validation_results,
)
from firstlook.sources.file_names import skipped_files
from firstlook.storage.output import OutputTransaction, Output, publish

log = logging.getLogger(__name__)

# A record's position in the source files. Deduplication keeps the last per key in this order.
RECORD_ORDER = ("file_name", "record_no")


class RowCountMismatchError(RuntimeError):
    """Raised when the valid and rejected record counts do not sum to the total."""


def load_listings(spark: SparkSession, input_folder: str, output_folder: str) -> Output:
    """Publish valid records as ``listings`` and invalid records as ``rejected``."""
    output = Output(spark, output_folder)
    with output.draft() as draft:
        load(draft, "listings", input_folder, schemas.LISTING_FILES)
    return output


def load_crime(spark: SparkSession, input_folder: str, output_folder: str) -> Output:
    """Publish ``months``, with the last valid record per file and month, and ``rejected``."""
    output = Output(spark, output_folder)
    with output.draft() as draft:
        load(
            draft,
            "months",
            input_folder,
            schemas.CRIME_FILES,
            key=["file_name", "vano", "mes"],
        )
    return output


def load_epidemic(spark: SparkSession, input_folder: str, output_folder: str) -> Output:
    """Publish ``panel``, with the last valid record per location and date, and ``rejected``.

    The panel is partitioned by date to allow partition pruning.
    """
    layout = schemas.EPIDEMIC_DAYS
    key = schemas.EPIDEMIC_KEY
    output = Output(spark, output_folder)
    with output.draft() as draft:
        load(draft, "panel", input_folder, layout, key, partition_by="date")
    return output


def report_rejects(
    sources: Mapping[str, tuple[DataFrame, schemas.Layout]], output_folder: str
) -> Output:
    """Publish invalid records from each source's chunks as ``rejected``, with a ``table_name``."""
    rejected = {
        name: get_validation_results(*source).filter(IS_REJECTED)
        for name, source in sources.items()
    }
    return publish(
        output_folder, rejected=union_labelled(rejected, "table_name").hint("rebalance")
    )


def load(
    draft: OutputTransaction,
    table: str,
    input_folder: str,
    layout: schemas.Layout,
    key: Sequence[str] = (),
    partition_by: str | None = None,
    with_header_size: bool = False,
) -> None:
    """Write a folder's valid records to ``table`` and its invalid records to ``rejected``.

    Files are read and validated once. If ``key`` is given, all valid records go to ``records``, and
    ``table`` is deduplicated to the last record per key and optionally partitioned. Row counts are
    stored in ``notes["records"]``, and files that Spark ignores in ``notes["skipped_files"]``.
    """
    draft.notes["skipped_files"] = skipped_files(draft.spark, input_folder)
    validated = checked_records(folder_chunks(draft.spark, input_folder), layout)
    columns = get_valid_record_columns(layout, *["header_size"] * with_header_size)
    valid, rejected = write_validated_records(
        draft, "records" if key else table, validated, columns
    )
    counts = draft.notes["records"] = _count_written_rows(valid, rejected)
    if counts["good"] + counts["bad"] != counts["total"]:
        raise RowCountMismatchError(f"{counts}; did the files change during the load?")
    log.info("%s: %d good and %d bad records", table, counts["good"], counts["bad"])
    if key:
        latest = last_per_key(valid, key, RECORD_ORDER)
        if partition_by:
            # Range partitioning limits the folders each task writes and still splits skewed keys.
            num_partitions = estimate_partition_count(draft.spark, input_folder)
            latest = latest.repartitionByRange(
                num_partitions, partition_by, *RECORD_ORDER
            )
        draft.replace(table, latest, partition_by)


def write_validated_records(
    draft: OutputTransaction,
    table: str,
    validated: DataFrame,
    columns: Sequence[str],
    append: bool = False,
) -> list[DataFrame]:
    """Write valid records to ``table`` and invalid records to ``rejected``, and return both."""
    target_expr = f"if({IS_REJECTED}, 'rejected', {literal(table)})"
    return draft.split(
        validated, target_expr, {table: columns, "rejected": VALIDATION_COLUMNS}, append
    )


def _count_written_rows(good: DataFrame, bad: DataFrame) -> dict[str, int]:
    """Count written rows, deriving the total from record numbers to detect gaps and duplicates."""
    record_ids = {"good": good.select(*RECORD_ORDER), "bad": bad.select(*RECORD_ORDER)}
    file_counts = aggregate(
        union_labelled(record_ids, "verdict"),
        ["file_name"],
        "max(record_no) + 1 AS total",
        *(f"count_if(verdict = '{status}') AS {status}" for status in record_ids),
    )
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in ("total", *record_ids)
    )
    return file_counts.selectExpr(*sum_exprs).first().asDict()
