"""Read the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.sources.schemas import (
    CRIME_MONTHS,
    EPIDEMIC_DAYS,
    EPIDEMIC_UPDATES,
    LISTINGS,
    Layout,
)

# Schema of an archive table, which has one row per raw file.
ARCHIVE = Layout({"file_name": "string", "content": "string"})

LAYOUTS = {
    "listings": LISTINGS,
    "crime_months": CRIME_MONTHS,
    "epidemic_days": EPIDEMIC_DAYS,
    "epidemic_updates": EPIDEMIC_UPDATES,
    "listing_files": ARCHIVE,
    "crime_files": ARCHIVE,
    "epidemic_files": ARCHIVE,
    "share_price_files": ARCHIVE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(LAYOUTS[name].ddl).parquet(table_path(data_dir, name))
