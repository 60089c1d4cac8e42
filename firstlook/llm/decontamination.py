"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Documents and items are split into token windows, both verbatim and as templates, and joined on the
window hash. Matching windows with the same relative offset form a passage, which counts as a leak
if it is long enough and fills the item's slots consistently.

A size-capped Bloom filter of the benchmark prunes nearly all document windows before the join.
It is only an optimisation and does not affect the result, however large the benchmark is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from firstlook.llm.arrays import split_batches
from firstlook.llm.tables import (
    select_id_and_text,
    limit_arrow_batch_size,
    exclude_documents,
)
from firstlook.llm.templates import FIXED, NAME, Canonicaliser, Tokens
from firstlook.llm.words import BATCH_BYTES, WordSplitter, window_hashes
from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint_and_measure

# The Bloom filter uses four 64-bit words per benchmark window, up to this limit (32 MiB).
FILTER_WORDS = 2**22

_WINDOW_SCHEMA = (
    "doc_id bigint, is_template boolean, hash bigint, place bigint, "
    "types array<tinyint>, fillers array<bigint>"
)
_PASSAGE_KEYS = ["doc_id", "item_id", "is_template", "shift"]


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for leak detection. Lengths are in tokens (words or multi-word slots).

    A passage must cover ``passage_tokens``, or ``item_share`` of a shorter item. At least half of
    its tokens must match the item exactly. ``consistency`` is the fraction of the item's distinct
    slot values that must each map to a single replacement; distinct names must also stay distinct.
    Items shorter than ``window`` must match in full, and those shorter than ``min_item_tokens``
    are ignored.
    """

    window: int = 8
    passage_tokens: int = 13
    item_share: float = 0.8
    consistency: float = 0.8
    min_item_tokens: int = 5


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return ``matched_tokens`` and ``is_verbatim`` for each ``doc_id`` and leaked ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text``. The full text is searched, ignoring case and
    punctuation, except that template matching requires capitalised names. Null and empty texts
    never match. Documents with a null id are dropped, and rows sharing an id are treated as one
    document. The result is empty if either input is empty. Other columns are ignored.
    """
    items = select_id_and_text(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    item_windows, metrics = checkpoint_and_measure(
        items.mapInArrow(
            partial(_hash_benchmark_windows, rules),
            f"{_WINDOW_SCHEMA}, item_tokens bigint",
        ),
        windows="count(*)",
        widths="collect_set(size(types))",
    )
    bloom_filter = _build_bloom_filter(
        item_windows, min(4 * metrics["windows"] + 1, FILTER_WORDS)
    )
    texts = limit_arrow_batch_size(select_id_and_text(documents)).filter(
        "doc_id IS NOT NULL"
    )
    windows = texts.mapInArrow(
        partial(_find_candidate_windows, list(metrics["widths"]), bloom_filter),
        _WINDOW_SCHEMA,
    )
    item_lookup = item_windows.selectExpr(
        "is_template",
        "hash",
        "doc_id AS item_id",
        "place AS item_place",
        "fillers AS item_fillers",
        "item_tokens",
    )
    passages = _align_passages(
        join_group_stats(windows, item_lookup, ["is_template", "hash"])
    )
    leaks = passages.filter(
        f"""matched_tokens >= least({rules.passage_tokens}, {rules.item_share} * item_tokens)
            AND 2 * equal_tokens >= matched_tokens
            AND slot_values - conflicts >= {rules.consistency} * slot_values"""
    )
    return aggregate(
        leaks,
        ["doc_id", "item_id"],
        "max(matched_tokens) AS matched_tokens",
        "max(equal_tokens) = max(matched_tokens) AS is_verbatim",
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the maximum ``matched_tokens`` for each ``doc_id``.

    Nulls, empty texts and duplicate ids are handled as in :func:`find_leaks`.
    """
    leaks = aggregate(
        find_leaks(documents, benchmark, rules),
        ["doc_id"],
        "count(*) AS n_items",
        "max(matched_tokens) AS matched_tokens",
    )
    ids = select_id_and_text(documents).select("doc_id").dropna().distinct()
    flagged = ids.join(leaks, "doc_id", "left").fillna(0)
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "matched_tokens"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_leaks`, keeping all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, rules))


def _align_passages(matches: DataFrame) -> DataFrame:
    """Align matching windows by token, and count matched tokens and slot conflicts per passage."""
    tokens = matches.selectExpr(
        "doc_id",
        "item_id",
        "is_template",
        "place - item_place AS shift",
        "item_tokens",
        "item_place",
        "posexplode(arrays_zip(types, fillers, item_fillers)) AS (step, token)",
    ).selectExpr(
        *_PASSAGE_KEYS, "item_tokens", "item_place + step AS item_place", "token.*"
    )
    value_stats = aggregate(
        tokens.distinct().repartition(*_PASSAGE_KEYS),
        [*_PASSAGE_KEYS, "item_tokens", "types", "item_fillers"],
        "count(*) AS n_tokens",
        "count_if(fillers = item_fillers) AS n_equal",
        "min(fillers) AS filler",
        "min(fillers) < max(fillers) AS varies",
    )
    is_name = f"types = {NAME} AND NOT varies"
    name_collisions = (
        f"count_if({is_name}) - size(collect_set(if({is_name}, filler, NULL)))"
    )
    return aggregate(
        value_stats,
        [*_PASSAGE_KEYS, "item_tokens"],
        "sum(n_tokens) AS matched_tokens",
        "sum(n_equal) AS equal_tokens",
        f"count_if(types != {FIXED}) AS slot_values",
        f"count_if(varies) + {name_collisions} AS conflicts",
    )


def _build_bloom_filter(windows: DataFrame, size: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter that sets two bits in one word per hash.

    The bits are aggregated on the executors, so only the words are collected to the driver.
    """
    bitmasks = windows.selectExpr(
        f"shiftrightunsigned(hash, 32) * {size} >> 32 AS word",
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int((hash >> 6) & 63)) AS bits",
    )
    nonzero_words = aggregate(bitmasks, ["word"], "bit_or(bits) AS bits").toArrow()
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _may_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bitset.take(((hashes >> 32) * len(bitset) >> 32).view(np.int64))
    return (words >> (hashes & 63)) & (words >> ((hashes >> 6) & 63)) & 1 == 1


def _iter_tokenizations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, bool, Tokens]]:
    splitter = WordSplitter()
    canonicaliser = Canonicaliser()
    for batch in split_batches(batches, BATCH_BYTES):
        words = splitter.split(batch["text"].to_pylist())
        yield batch["doc_id"], False, Tokens.verbatim(words)
        yield batch["doc_id"], True, canonicaliser.template(words)


def _hash_benchmark_windows(
    rules: LeakThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, is_template, tokens in _iter_tokenizations(batches):
        lengths = np.diff(tokens.bounds)
        for width in range(min(rules.min_item_tokens, rules.window), rules.window + 1):
            hashes, starts, offsets = window_hashes(tokens.hashes, tokens.bounds, width)
            item_tokens = np.repeat(lengths, np.diff(offsets))
            width_mask = np.minimum(item_tokens, rules.window) == width
            batch = _windows_to_batch(
                ids, is_template, tokens, hashes[width_mask], starts[width_mask], width
            )
            yield batch.append_column("item_tokens", pa.array(item_tokens[width_mask]))


def _find_candidate_windows(
    widths: list[int], known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, is_template, tokens in _iter_tokenizations(batches):
        for width in widths:
            hashes, starts, _ = window_hashes(tokens.hashes, tokens.bounds, width)
            candidates = np.flatnonzero(_may_contain(known.value, hashes))
            if len(candidates):
                yield _windows_to_batch(
                    ids,
                    is_template,
                    tokens,
                    hashes[candidates],
                    starts[candidates],
                    width,
                )


def _windows_to_batch(
    ids: pa.Array,
    is_template: bool,
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    text_indices = tokens.bounds.searchsorted(starts, side="right") - 1
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "doc_id": ids.take(text_indices),
            "is_template": np.full(len(starts), is_template),
            "hash": hashes.view(np.int64),
            "place": starts - tokens.bounds[text_indices],
            "types": pa.ListArray.from_arrays(offsets, tokens.types[token_indices]),
            "fillers": pa.ListArray.from_arrays(
                offsets, tokens.fillers[token_indices].view(np.int64)
            ),
        }
    )
