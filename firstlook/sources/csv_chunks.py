"""Distribute CSV files across tasks in chunks of bounded size.

A chunk is a row of ``file_name``, ``first_record_no`` and ``content``: the file's header line
followed by complete records, as bytes. Spark's native CSV reader processes a multiline file in a
single task. This module can split files of any size:

* A small file becomes one chunk and is never shuffled.
* A larger file that fits in memory is split into chunks by the task that reads it.
* Any other file is read by multiple tasks: see :mod:`firstlook.sources.csv_lines`.

All three use the boundaries from :mod:`firstlook.sources.csv_framing`, so their records match.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstlook.operators.reshape import union_all
from firstlook.sources.csv_framing import split_header
from firstlook.sources.csv_lines import (
    CHUNK_SCHEMA,
    records_to_chunks,
    chunks_from_lines,
)
from firstlook.sources.file_names import COMPRESSED_SUFFIX_PATTERN, FILE_NAME_EXPR
from firstlook.storage.files import Folder, escape_wildcards

CHUNK_BYTES = 2 * 1024 * 1024

# Maximum size of a file read in full. Larger files have records counted in segments of this size.
WHOLE_FILE_BYTES = 128 * 1024 * 1024

_BYTES_PER_TASK = (512 * 1024, 128 * 1024 * 1024)

_IS_COMPRESSED = f"_metadata.file_name RLIKE '{COMPRESSED_SUFFIX_PATTERN}'"


def folder_chunks(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the files in a folder as chunks, optionally restricted to ``file_names``."""
    paths = [folder]
    if file_names is not None:
        paths = [f"{folder}/{escape_wildcards(name)}" for name in file_names]
    files = spark.read.format("binaryFile").load(paths)
    needs_line_reader = (
        f"(_metadata.file_size > {WHOLE_FILE_BYTES} OR {_IS_COMPRESSED})"
    )
    is_small = f"(_metadata.file_size <= {CHUNK_BYTES} AND NOT {needs_line_reader})"
    chunk_exprs = f"{FILE_NAME_EXPR} AS file_name", "0L AS first_record_no", "content"
    # Without coalescing, Spark would launch a task for every few dozen small files.
    n_partitions = estimate_partition_count(spark, folder)
    chunks = [files.filter(is_small).selectExpr(*chunk_exprs).coalesce(n_partitions)]
    large_files = files.filter(f"NOT {is_small}")
    if not large_files.isEmpty():
        split_chunks = _split_into_chunks(
            large_files.filter(f"NOT {needs_line_reader}").selectExpr(*chunk_exprs)
        )
        # Shuffling is only worthwhile when the input is too small to use every core otherwise.
        chunks.append(
            _repartition_chunks(split_chunks)
            if n_partitions <= spark.sparkContext.defaultParallelism
            else split_chunks
        )
        if not large_files.filter(needs_line_reader).isEmpty():
            lines = spark.read.text(paths, lineSep="\n").filter(needs_line_reader)
            chunks.append(chunks_from_lines(lines, WHOLE_FILE_BYTES, CHUNK_BYTES))
    return union_all(chunks)


def read_archive_chunks(archive: DataFrame) -> DataFrame:
    """Read an archive table of ``file_name`` and ``content`` as chunks.

    Small files are also shuffled if the table has too few part files to use every core.
    """
    files = archive.selectExpr(
        "file_name", "0L AS first_record_no", "binary(content) AS content"
    )
    small_files = files.filter(f"length(content) <= {CHUNK_BYTES}")
    split_chunks = _split_into_chunks(files.filter(f"length(content) > {CHUNK_BYTES}"))
    if len(archive.inputFiles()) < archive.sparkSession.sparkContext.defaultParallelism:
        return _repartition_chunks(small_files.unionByName(split_chunks))
    return small_files.unionByName(_repartition_chunks(split_chunks))


def estimate_partition_count(spark: SparkSession, folder: str) -> int:
    """Estimate a folder's partition count: one per core, subject to partition size limits."""
    total_bytes = max(Folder(spark, folder).size(), 1)
    max_partitions, min_partitions = (
        math.ceil(total_bytes / limit) for limit in _BYTES_PER_TASK
    )
    return max(
        min_partitions, min(max_partitions, spark.sparkContext.defaultParallelism)
    )


def _repartition_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("file_name", "first_record_no")


def _split_into_chunks(files: DataFrame) -> DataFrame:
    chunk_bytes = CHUNK_BYTES

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                header, records = split_header(content.as_py())
                yield from records_to_chunks(
                    file_name, header, 0, [records], chunk_bytes
                )

    return files.mapInArrow(split_files, CHUNK_SCHEMA)
