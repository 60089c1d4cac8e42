"""Archives: tables that hold many small files as rows of ``file_name`` and ``content``."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstlook.sources.file_names import escape_file_name
from firstlook.sources.tables import read_table
from firstlook.storage.files import Folder, TaskFolder
from firstlook.storage.scratch import new_scratch_folder


def unpack(archive: DataFrame, folder: str) -> None:
    """Extract an archive into a new ``folder``, writing the files on the executors.

    File names that Spark cannot read are escaped. The CSV readers report the original names.
    """
    target = Folder(archive.sparkSession, folder)
    target.create()
    file_counts = archive.mapInArrow(
        partial(_save_files, target.for_tasks()), "files bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def unpack_to_scratch(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract an archive to a new scratch folder and return its path, for folder-based jobs."""
    folder = new_scratch_folder(spark, table_name)
    unpack(read_table(spark, data_dir, table_name), folder)
    return folder


def _save_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            folder.write(escape_file_name(file_name), content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})
