"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Compute a signature from each text's weighted word shingles. Texts with identical words are
   collapsed to one representative.
2. Bucket signatures by band. Members of oversized buckets are rebucketed by their rarest slots, so
   that a passage common to many texts does not by itself put them in the same bucket.
3. Within each bucket, link signatures with enough matching slots to form *candidate clusters*.
4. Within each candidate cluster, compare the texts exactly. Only this step shuffles text.

Bucket and cluster sizes are not capped: see :mod:`firstlook.llm.linking`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from firstlook.llm.arrays import (
    to_binary,
    list_parent_indices,
    split_batches,
    segment_sum,
    slice_by_bytes,
)
from firstlook.llm.components import connected_components
from firstlook.llm.linking import link_within_groups
from firstlook.llm.probminhash import Shingles, compute_signatures
from firstlook.llm.tables import (
    select_id_and_text,
    limit_arrow_batch_size,
    exclude_documents,
)
from firstlook.llm.words import BATCH_BYTES, WordSplitter
from firstlook.operators.ordering import head_rows
from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint, checkpoint_and_measure

# Approximate size of a candidate block, in rows (signatures or texts) and in characters.
BLOCK_ROWS = 1024
BLOCK_CHARS = 8 * 1024 * 1024

# Each signature slot stores 32 bits of its shingle's hash.
_SLOT_DTYPE = np.dtype("<u4")

_BITMAP_BITS_PER_SHINGLE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 15,000 for a pair exactly at the
    threshold, and 1 in two million for a pair at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_slots: int = 5

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> int:
        """Minimum matching slots for a candidate: 4.5 standard deviations below the threshold."""
        stddev = math.sqrt(self.slots * self.threshold * (1 - self.threshold))
        return max(math.ceil(self.slots * self.threshold - 4.5 * stddev), 1)


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and an ``is_duplicate`` flag.

    Two texts are linked if the probability Jaccard similarity of their count-weighted shingles
    meets the threshold. Clusters are the connected components of these links, and ``class_id`` is
    the smallest id in the cluster. Case and punctuation are ignored. Texts shorter than a shingle
    must have the same words, and texts without words must be identical; null text is treated as
    empty. Rows with a null id are dropped. Rows sharing an id form one document, which can be
    linked through any of its texts. Empty input returns no rows. Other columns are ignored.
    """
    ids = select_id_and_text(documents).select("doc_id").dropna().distinct()
    duplicates = _find_duplicates(
        _drop_duplicate_rows(select_id_and_text(documents)), similarity
    )
    return ids.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "class_id IS NOT NULL AS is_duplicate",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each cluster, plus rows with a null id.

    Rows with identical id and text are deduplicated. All columns are preserved.
    """
    deduplicated = _drop_duplicate_rows(documents)
    return exclude_documents(deduplicated, _find_duplicates(deduplicated, similarity))


def _drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Only texts with a duplicate id are shuffled."""
    # Wrap the id in a struct to make the join key null-safe.
    rows = documents.selectExpr("struct(*) AS row", "struct(doc_id) AS key")
    duplicate_keys, metrics = checkpoint_and_measure(
        rows.groupBy("key").count().filter("count > 1"), n_ids="count(*)"
    )
    if not metrics["n_ids"]:
        return documents
    with_counts = join_group_stats(rows, duplicate_keys, ["key"], "left")
    deduplicated = (
        with_counts.filter("count > 1")
        .select("row.*")
        .dropDuplicates(["doc_id", "text"])
    )
    return with_counts.filter("count IS NULL").select("row.*").union(deduplicated)


def _find_duplicates(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every ``doc_id`` except the smallest in each cluster, with its ``class_id``."""
    texts = limit_arrow_batch_size(select_id_and_text(documents)).filter(
        "doc_id IS NOT NULL"
    )
    schema = "id bigint, n_chars bigint, has_words boolean, fingerprint binary, signature binary"
    signatures = checkpoint(
        texts.mapInArrow(partial(_compute_signature_batches, similarity), schema)
    )
    exact_duplicates = checkpoint(_find_exact_duplicates(signatures))
    with_roots = join_group_stats(
        signatures,
        exact_duplicates.withColumnRenamed("node", "id"),
        ["id", "fingerprint"],
        "left",
    )
    representatives = with_roots.filter("root IS NULL AND has_words")
    candidate_clusters = connected_components(
        _find_candidate_links(representatives, similarity)
    )
    verified_links = _verify_candidates(
        candidate_clusters, representatives, texts, similarity
    )
    clusters = connected_components(
        verified_links.unionByName(exact_duplicates.select("node", "root"))
    )
    return clusters.toDF("doc_id", "class_id")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    fingerprints = signatures.select("id", "fingerprint")
    groups = aggregate(
        fingerprints, ["fingerprint"], "min(id) AS root", "max(id) AS last"
    )
    duplicates = join_group_stats(
        fingerprints, groups.filter("root < last").drop("last"), ["fingerprint"]
    )
    return duplicates.filter("id > root").selectExpr(
        "id AS node", "fingerprint", "root"
    )


def _find_candidate_links(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_hashes = _hash_bands(signatures, similarity.band_slots, similarity.bands).drop(
        "fingerprint"
    )
    is_oversized = f"count > {BLOCK_ROWS}"
    members, metrics = checkpoint_and_measure(
        join_group_stats(band_hashes, _find_shared_buckets(band_hashes), ["group_id"]),
        n_crowded=f"count_if({is_oversized})",
    )
    if metrics["n_crowded"]:
        skewed_signatures = join_group_stats(
            signatures, members.filter(is_oversized).select("id").distinct(), ["id"]
        )
        rebucketed = _bucket_by_rarest_slots(
            checkpoint(skewed_signatures), similarity
        ).select(*members.columns)
        members = members.filter(f"NOT {is_oversized}").unionByName(
            checkpoint(rebucketed)
        )
    return link_within_groups(
        members.selectExpr("group_id", "id", "1L AS weight"),
        signatures.selectExpr("id", "signature AS payload"),
        partial(_compare_signatures, similarity),
        BLOCK_ROWS,
    )


def _bucket_by_rarest_slots(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket signatures so that every pair with enough matching slots shares a bucket.

    Uses prefix filtering: two signatures that differ in at most ``d`` slots share a slot that is
    among the ``d + 1`` rarest of each.
    """
    slots = _hash_bands(signatures, 1, similarity.slots)
    with_counts = join_group_stats(
        slots, _find_shared_buckets(slots), ["group_id"], "left"
    ).fillna({"count": 1})
    prefix_length = similarity.slots - similarity.least_agreement + 1
    rarest_slots = head_rows(
        with_counts, ["count", "group_id"], prefix_length, by=["id", "fingerprint"]
    )
    return rarest_slots.filter("count > 1")


def _hash_bands(signatures: DataFrame, band_slots: int, n_bands: int) -> DataFrame:
    """Return one row per signature and band, with the band's hash as ``group_id``."""
    band_bytes = band_slots * _SLOT_DTYPE.itemsize
    bands = signatures.selectExpr("*", f"explode(sequence(0, {n_bands - 1})) AS run")
    hash_expr = (
        f"xxhash64(run, substring(signature, run * {band_bytes} + 1, {band_bytes}))"
    )
    return bands.selectExpr(f"{hash_expr} AS group_id", "id", "fingerprint")


def _find_shared_buckets(band_hashes: DataFrame) -> DataFrame:
    return band_hashes.groupBy("group_id").count().filter("count > 1")


def _verify_candidates(
    candidate_clusters: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    members = candidate_clusters.selectExpr(
        "root AS group_id", "explode(array(node, root)) AS id"
    ).distinct()
    weights = signatures.selectExpr(
        "id", f"greatest(n_chars, {BLOCK_CHARS // BLOCK_ROWS}) AS weight"
    )
    return link_within_groups(
        checkpoint(join_group_stats(weights, members, ["id"])),
        texts.toDF("id", "payload"),
        partial(_compare_texts, similarity, WordSplitter()),
        BLOCK_CHARS,
    )


def _compute_signature_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter()
    for batch in split_batches(batches, BATCH_BYTES):
        texts = batch["text"].to_pylist()
        words = splitter.split(texts)
        slots = compute_signatures(
            Shingles.of(words, similarity.shingle_words), similarity.slots
        )
        fingerprints = [
            xxhash.xxh3_128_digest(words.hashes[start:stop].tobytes() or text.encode())
            for text, (start, stop) in zip(texts, pairwise(words.bounds.tolist()))
        ]
        bounds = np.arange(len(batch) + 1) * similarity.slots
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "n_chars": np.diff(words.char_bounds) - 1,
                "has_words": np.diff(words.bounds) > 0,
                "fingerprint": fingerprints,
                "signature": to_binary(slots.astype(_SLOT_DTYPE).ravel(), bounds),
            }
        )


def _compare_signatures(
    similarity: SimilarityConfig, payloads: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    slots = np.frombuffer(b"".join(payloads.to_pylist()), _SLOT_DTYPE).reshape(
        len(payloads), -1
    )
    min_matches = similarity.least_agreement
    return (
        lambda row, others: (slots[others] == slots[row]).sum(axis=1, dtype=np.int16)
        >= min_matches
    )


def _compare_texts(
    similarity: SimilarityConfig, splitter: WordSplitter, payloads: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact similarity predicate that first prunes pairs using an upper bound.

    If shared shingles make up fractions ``a`` and ``b`` of two texts, their similarity is at most
    ``1 / (1 / a + 1 / b - 1)``. Each bit set in only one bitmap implies an unshared shingle.
    """
    shingles = Shingles.concatenate(
        [
            Shingles.of(
                splitter.split(payloads[rows].to_pylist()), similarity.shingle_words
            )
            for rows in slice_by_bytes(payloads, BATCH_BYTES)
        ]
    )
    bitmaps = _build_shingle_bitmaps(shingles)
    n_bits = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    totals = segment_sum(shingles.weights, shingles.bounds)
    min_similarity = similarity.threshold - 1e-9

    def is_similar(row: int, others: np.ndarray) -> np.ndarray:
        shared_bits = np.bitwise_count(bitmaps[others] & bitmaps[row]).sum(
            axis=1, dtype=np.int32
        )
        a = (totals[row] - n_bits[row] + shared_bits) / max(totals[row], 1)
        b = (totals[others] - n_bits[others] + shared_bits) / np.maximum(
            totals[others], 1
        )
        is_match = (shared_bits > 0) & (a * b >= min_similarity * (a + b - a * b))
        is_match[is_match] = [
            shingles.similarity(row, other) >= min_similarity
            for other in others[is_match]
        ]
        return is_match

    return is_similar


def _build_shingle_bitmaps(shingles: Shingles) -> np.ndarray:
    """Build one bitmap of 64-bit words per text, setting a bit for each of its shingles."""
    n_texts = len(shingles.bounds) - 1
    width = _BITMAP_BITS_PER_SHINGLE * len(shingles.hashes) // (64 * n_texts) + 1
    bitmaps = np.zeros(n_texts * width, np.uint64)
    word_indices = list_parent_indices(shingles.bounds) * width + (
        (shingles.hashes >> 6) % width
    ).astype(np.int64)
    np.bitwise_or.at(bitmaps, word_indices, np.uint64(1) << (shingles.hashes & 63))
    return bitmaps.reshape(n_texts, width)
