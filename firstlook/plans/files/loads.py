"""Inspecting and loading the raw files.

A data folder stores raw files in archive tables. Queries that run a job on a folder of files
unpack the archive first.
"""

from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.sql import quote
from firstlook.jobs import loading
from firstlook.operators.reshape import union_labelled
from firstlook.sources.archive import unpack_to_scratch
from firstlook.sources.csv_chunks import read_archive_chunks
from firstlook.sources.csv_scan import STRICT_FORMAT, scan_csv
from firstlook.sources.csv_types import infer_file_types
from firstlook.sources.schemas import CRIME_FILES, EPIDEMIC_DAYS, LISTING_FILES
from firstlook.sources.tables import read_table
from firstlook.storage.scratch import new_scratch_folder
from firstlook.streaming.ingest import ingest_listings
from firstlook.streaming.replay import replay_archive

ARCHIVE_LAYOUTS = {
    "listing_files": LISTING_FILES,
    "crime_files": CRIME_FILES,
    "epidemic_files": EPIDEMIC_DAYS,
}

# Maps each share price CSV header to its output column name and type.
SHARE_PRICE_COLUMNS = {
    "Date": ("trade_date", "date"),
    "Open": ("open_price", "double"),
    "High": ("high_price", "double"),
    "Low": ("low_price", "double"),
    "Close": ("close_price", "double"),
    "Adj Close": ("adj_close", "double"),
    "Volume": ("volume", "bigint"),
}


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily share prices from CSV files using schema inference."""
    files = unpack_to_scratch(spark, data_dir, "share_price_files")
    prices = scan_csv(spark, files, spelling=STRICT_FORMAT)
    # The casts are only needed when type inference is ambiguous, such as for whole-number prices.
    return prices.selectExpr(
        "file_name",
        *(
            f"CAST({_cast_to_string_unless_type(prices, header, data_type)} AS {data_type}) AS {name}"
            for header, (name, data_type) in SHARE_PRICE_COLUMNS.items()
        ),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per raw file, to show where unexpected text causes schema drift."""
    inferred_types = {
        name: infer_file_types(read_archive_chunks(read_table(spark, data_dir, name)))
        for name in [*ARCHIVE_LAYOUTS, "share_price_files"]
    }
    return union_labelled(inferred_types, "table_name")


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected raw record with its rejection reason."""
    sources = {
        name: (read_archive_chunks(read_table(spark, data_dir, name)), layout)
        for name, layout in ARCHIVE_LAYOUTS.items()
    }
    output = loading.report_rejects(sources, new_scratch_folder(spark, "rejects"))
    return output.read("rejected").drop("fields")


def listings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rental files, with quoted multi-line titles, into a validated and typed table."""
    files = unpack_to_scratch(spark, data_dir, "listing_files")
    return loading.load_listings(
        spark, files, new_scratch_folder(spark, "loaded")
    ).read("listings")


def crime_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wide crime files with differing headers into one table with a row per file and month."""
    files = unpack_to_scratch(spark, data_dir, "crime_files")
    months = loading.load_crime(spark, files, new_scratch_folder(spark, "loaded")).read(
        "months"
    )
    return months.drop("record_no")


def epidemic_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw epidemic export into a typed panel with a row per location and day."""
    files = unpack_to_scratch(spark, data_dir, "epidemic_files")
    panel = loading.load_epidemic(
        spark, files, new_scratch_folder(spark, "loaded")
    ).read("panel")
    return panel.select(*EPIDEMIC_DAYS.columns, *loading.RECORD_ORDER)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rental files exactly once as they arrive and return the per-file load log."""
    source = replay_archive(spark, data_dir, "listing_files")
    return ingest_listings(spark, source, new_scratch_folder(spark, "ingested")).read(
        "load_log"
    )


def _cast_to_string_unless_type(df: DataFrame, column: str, data_type: str) -> str:
    """Return SQL that casts ``column`` to string unless it already has ``data_type``.

    A string can then be cast to any target type. Returns ``NULL`` if the column is missing.
    """
    actual_type = dict(df.dtypes).get(column)
    if actual_type is None:
        return "NULL"
    return quote(column) if actual_type == data_type else f"string({quote(column)})"
