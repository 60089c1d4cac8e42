"""Schemas and shared helpers for corpus tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators.skew import join_group_stats
from firstlook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (null as empty) to avoid column name collisions."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    Default batches hold tens of megabytes of documents, and their buffers stay allocated off-heap.
    Spark only supports this setting at session level, so it affects the whole session.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, "2m")
    return df


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded``. No text is shuffled if that table is small."""
    rows = documents.selectExpr("struct(*) AS row", "bigint(doc_id) AS doc_id")
    exclusion_flags = excluded.selectExpr("doc_id", "TRUE AS is_unwanted").distinct()
    return (
        join_group_stats(rows, exclusion_flags, ["doc_id"], "left")
        .filter("is_unwanted IS NULL")
        .select("row.*")
    )
