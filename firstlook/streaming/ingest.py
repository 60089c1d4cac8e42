"""Ingest rental CSV files as they arrive, each exactly once."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.jobs.loading import write_validated_records
from firstlook.operators.reshape import aggregate, union_all
from firstlook.sources.csv_chunks import folder_chunks
from firstlook.sources.csv_validation import checked_records, get_valid_record_columns
from firstlook.sources.file_names import FILE_NAME_EXPR, skipped_files
from firstlook.sources.schemas import LISTING_FILES
from firstlook.storage.output import OutputTransaction, Output
from firstlook.streaming.runner import Inbox, run_stream


def ingest_listings(spark: SparkSession, inbox: Inbox, output_folder: str) -> Output:
    """Append valid records to ``listings`` and invalid ones to ``rejected``, and log the counts.

    The stream carries only the names of new files, at most ``files_per_batch`` at a time. Their
    contents are read by the batch reader, which can split a large file across tasks.
    """

    def process_batch(draft: OutputTransaction, files_df: DataFrame) -> None:
        # Spark lists a batch's files more than once if any file name contains a wildcard.
        file_names = sorted({name for [name] in files_df.collect()})
        validated_df = checked_records(
            folder_chunks(spark, inbox.folder, file_names), LISTING_FILES
        )
        columns = get_valid_record_columns(LISTING_FILES)
        valid_df, rejected_df = write_validated_records(
            draft, "listings", validated_df, columns, append=True
        )
        draft.append("load_log", _build_load_log(files_df, valid_df, rejected_df))
        draft.notes["skipped_files"] = skipped_files(spark, inbox.folder)

    file_stream = (
        inbox.reader(spark)
        .format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(inbox.folder)
    )
    return run_stream(
        file_stream.selectExpr(f"{FILE_NAME_EXPR} AS file_name"),
        inbox,
        output_folder,
        process_batch,
    )


def _build_load_log(
    files_df: DataFrame, valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Compute per-file load statistics from the records that were actually written."""
    null_columns = ("bigint(NULL) AS id", "date(NULL) AS last_review")
    entries = union_all(
        [
            valid_df.selectExpr("file_name", "TRUE AS is_good", "id", "last_review"),
            rejected_df.selectExpr("file_name", "FALSE AS is_good", *null_columns),
            files_df.selectExpr("file_name", "boolean(NULL) AS is_good", *null_columns),
        ]
    )
    return aggregate(
        entries,
        ["file_name"],
        "count(is_good) AS n_records",
        "count_if(is_good) AS n_good",
        "count_if(NOT is_good) AS n_bad",
        "count(DISTINCT id) AS n_listings",
        "max(last_review) AS latest_review",
    )
