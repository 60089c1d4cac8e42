"""Replay stored data as a file stream, to backfill or test a streaming job."""

import math
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firstlook.sources.archive import unpack_to_scratch
from firstlook.sources.tables import read_table, table_path
from firstlook.storage.scratch import new_scratch_folder
from firstlook.streaming.runner import Inbox

# Target number of batches per replay. More are used if they would exceed the default batch size.
REPLAY_BATCHES = 3


def replay_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> Inbox:
    """Return an inbox containing all rows of a table as Parquet files.

    A table that already has enough files is streamed in place. Otherwise it is first split into
    files in a scratch folder; pass ``columns`` to prune unused columns from that copy.
    """
    df = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        folder = new_scratch_folder(spark, name)
        rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
        df.select(*columns).write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    return _create_inbox(folder, len(df.inputFiles()))


def replay_archive(spark: SparkSession, data_dir: str, name: str) -> Inbox:
    """Unpack an archive to a scratch folder and return an inbox for its files."""
    return _create_inbox(
        unpack_to_scratch(spark, data_dir, name),
        read_table(spark, data_dir, name).count(),
    )


def _create_inbox(folder: str, n_files: int) -> Inbox:
    return Inbox(
        folder, min(max(math.ceil(n_files / REPLAY_BATCHES), 1), Inbox.files_per_batch)
    )
