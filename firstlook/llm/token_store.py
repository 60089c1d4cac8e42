"""Storage for a corpus's token ids in ``doc_id`` order, with one wavelet matrix file per shard::

    <folder>/manifest/part-....parquet    file, start, n_tokens, n_documents
    <folder>/00003-00000-9c1f20aa.wvm

Only files listed in the manifest belong to the store. Spark writes the manifest last, so failed or
duplicate task attempts are harmless. Every lookup is a Spark job that opens each shard once.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.sql import item_at
from firstlook.llm.arrays import to_binary, lengths_to_bounds
from firstlook.llm.tables import select_id_and_text, limit_arrow_batch_size
from firstlook.llm.tokens import TOKEN_ID_DTYPE, SharedTokenizer, encode_batches
from firstlook.llm.wavelet import BitPlane, WaveletMatrix
from firstlook.storage.files import Folder, TaskFolder
from firstlook.storage.scratch import checkpoint

TOKENS_PER_SHARD = 2**21

_SHARDS_PER_TASK = 32
_MAGIC = b"WVMX0001"
_HEADER_FORMAT = "<8sQQQ"
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"


@dataclass
class Shard:
    """A contiguous range of complete documents.

    A shard file has a header (magic bytes, then document, token and plane counts) and one
    checksummed Zstandard frame containing the document ids, their lengths, the bit planes, and a
    null-id mask with one byte per document. Integers are 64-bit little-endian.
    """

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, documents: list[dict]) -> "Shard":
        """Build a shard from encoded documents with ``doc_id``, ``n_tokens`` and ``ids`` fields."""
        token_ids = np.frombuffer(
            b"".join(document["ids"] for document in documents), TOKEN_ID_DTYPE
        )
        return cls(
            pa.array([document["doc_id"] for document in documents], pa.int64()),
            lengths_to_bounds([document["n_tokens"] for document in documents]),
            WaveletMatrix.build(token_ids),
        )

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            *(plane.packed for plane in self.tokens.planes),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        counts = len(self.doc_ids), len(self.tokens), len(self.tokens.planes)
        header = struct.pack(_HEADER_FORMAT, _MAGIC, *counts)
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return header + compressor.compress(
            b"".join(section.tobytes() for section in sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialise a shard file, raising an error if it is corrupt or in another format."""
        magic, n_documents, n_tokens, n_planes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        body = np.frombuffer(
            zstandard.decompress(content[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
        )
        section_sizes = [8 * n_documents] * 2 + [
            BitPlane.size_in_bytes(n_tokens)
        ] * n_planes
        doc_ids, lengths, *planes, is_null = np.split(body, np.cumsum(section_sizes))
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            lengths_to_bounds(lengths.view("<i8")),
            WaveletMatrix([BitPlane(packed, n_tokens) for packed in planes]),
        )


class TokenStore:
    """Reader for :func:`write_token_store` output. Token positions are global and zero-based."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )
        self._files = Folder(spark, folder).for_tasks()

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and binary-encoded ``ids``."""

        def read(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary(
                    shard.tokens.decode().astype(TOKEN_ID_DTYPE), shard.bounds
                ),
            }

        return self._map(
            read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, clipped to the store."""

        def read(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, len(shard.tokens))
            )
            return {
                "position": shard_start + positions,
                "token": shard.tokens.access(positions),
            }

        overlap_predicate = f"start < {stop}L AND start + n_tokens > {start}L"
        return self._map(read, "position bigint, token bigint", overlap_predicate)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the occurrences of each ``token`` as ``n``. An empty store returns no rows."""
        unique_tokens = sorted(set(tokens))

        def read(shard: Shard, _: int) -> dict:
            counts = list(map(shard.tokens.count, unique_tokens))
            return {
                "token": np.array(unique_tokens, np.int64),
                "n": np.array(counts, np.int64),
            }

        shard_counts = self._map(read, "token bigint, n bigint")
        return shard_counts.groupBy("token").sum("n").toDF("token", "n")

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def read(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._map(read, "position bigint, doc_id bigint, offset bigint")

    def _map(
        self, read: Callable[[Shard, int], dict], schema: str, predicate: str = "TRUE"
    ) -> DataFrame:
        shards = self.manifest.filter(predicate)
        parallelism = shards.sparkSession.sparkContext.defaultParallelism
        n_partitions = parallelism * (
            shards.count() // (parallelism * _SHARDS_PER_TASK) + 1
        )
        return shards.repartition(n_partitions).mapInArrow(
            partial(_read_shards, self._files, read), schema
        )


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> TokenStore:
    """Encode each ``text`` in full, append ``end_id``, and write the token ids to a new ``folder``.

    Documents are range-partitioned and sorted, and each task splits its partition into shards of
    about ``shard_tokens`` tokens; a longer document produces a larger shard. Null text is treated
    as empty. Null ids sort last, and rows with duplicate ids are all kept, ordered by a hash of
    their text. Empty input produces a store with no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    target.create()
    sort_keys = ["is_unnamed", "doc_id", "tiebreak"]
    sorted_documents = (
        limit_arrow_batch_size(select_id_and_text(documents))
        .selectExpr("*", "doc_id IS NULL AS is_unnamed", "xxhash64(text) AS tiebreak")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shared_tokenizer = SharedTokenizer(spark, tokenizer)
    write_partition = partial(
        _write, target.for_tasks(), shared_tokenizer, end_id, shard_tokens
    )
    shards = checkpoint(
        sorted_documents.mapInArrow(write_partition, f"part bigint, {_MANIFEST_SCHEMA}")
    )
    totals = dict(shards.groupBy("part").sum("n_tokens").collect())
    partition_sizes = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    start_expr = f"{item_at(accumulate(partition_sizes, initial=0), 'int(part)')} + start AS start"
    manifest = shards.selectExpr("file", start_expr, "n_tokens", "n_documents")
    manifest.write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


def _write(
    files: TaskFolder,
    tokenizer: SharedTokenizer,
    end_id: int | None,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards and yield manifest entries with a partition-relative ``start``."""
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_index, shard in enumerate(
        _build_shards(encode_batches(tokenizer, end_id, batches), size)
    ):
        content = shard.to_bytes()
        filename = f"{partition_id:05d}-{shard_index:05d}-{zlib.crc32(content):08x}.wvm"
        files.write(filename, content)
        entry = {
            "part": partition_id,
            "file": filename,
            "start": start,
            "n_tokens": len(shard.tokens),
        }
        yield pa.RecordBatch.from_pylist([entry | {"n_documents": len(shard.doc_ids)}])
        start += len(shard.tokens)


def _build_shards(
    encoded_batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[Shard]:
    """Group whole documents into shards, flushing each shard once it reaches ``size`` tokens."""
    buffer, n_tokens = [], 0
    for batch in encoded_batches:
        for document in batch.to_pylist():
            buffer.append(document)
            n_tokens += document["n_tokens"]
            if n_tokens >= size:
                yield Shard.of(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield Shard.of(buffer)


def _read_shards(
    files: TaskFolder,
    read: Callable[[Shard, int], dict],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield pa.record_batch(
                read(Shard.from_bytes(files.read(entry["file"])), entry["start"])
            )
