"""Tests that packing preserves all tokens and is about as efficient as best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest

from firstlook.llm import queries
from firstlook.llm.packing import assemble_sequences, chunk_documents, pack_best_fit
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import inject_task_failures

RNG = np.random.default_rng(0)

LENGTH_CASES = {
    "uniform": RNG.integers(1, 257, 900).tolist(),
    "mostly short": np.minimum(
        RNG.lognormal(3.5, 1, 2000).astype(int) + 1, 256
    ).tolist(),
    "pairs that complete each other": [140, 116] * 100,
    "one length": [64] * 500,
    "tiny ones for large gaps": [130] * 20 + [2] * 1200,
    "one longer among equals": [62] + [45] * 400,
}


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences in (sequence_id, offset, length) rows, asserting no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("lengths", LENGTH_CASES.values(), ids=LENGTH_CASES)
def test_sequence_count_is_close_to_best_fit_decreasing(table, lengths):
    packed = pack_best_fit(
        table("length bigint", [(length,) for length in lengths]), 256
    )
    placements = collect_rows(packed.select("sequence_id", "offset", "length"))
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert (
        count_sequences(placements, 256)
        <= 1.005 * best_fit_decreasing(lengths, 256) + 1
    )


def test_task_retries_do_not_duplicate_chunks(table):
    packed = pack_best_fit(
        inject_task_failures(table("length bigint", [(5,), (3,)] * 50)), 8
    )
    assert (
        count_sequences(
            collect_rows(packed.select("sequence_id", "offset", "length")), 8
        )
        == 50
    )


def test_preserves_unpackable_rows_and_extra_columns(table, clashing):
    chunks = clashing(
        table("length int, offset string", [(n, "old") for n in (None, 0, 9, 8)])
    )
    packed = pack_best_fit(chunks, 8)
    assert packed.columns == [*chunks.drop("offset").columns, "sequence_id", "offset"]
    assert_same_rows(
        packed.select("length", "offset", "id"),
        [
            (None, None, "other"),
            (0, None, "other"),
            (9, None, "other"),
            (8, 0, "other"),
        ],
    )


def test_empty_corpus_produces_no_sequences(corpus, vocabulary):
    assert pack_best_fit(chunk_documents(corpus([]), vocabulary, 8, 1), 8).isEmpty()


def test_documents_round_trip_through_packed_sequences(corpus, vocabulary, encode):
    packed = pack_best_fit(
        chunk_documents(corpus(EDGE_CASE_ROWS), vocabulary, 512, 1), 512
    )
    actual = []
    for _, n_tokens, ids, chunks in collect_rows(assemble_sequences(packed)):
        assert len(ids) == 4 * n_tokens
        parts = np.split(
            np.frombuffer(ids, "<u4"), [chunk["offset"] for chunk in chunks[1:]]
        )
        actual += [
            (chunk["doc_id"], chunk["piece"], part.tolist())
            for chunk, part in zip(chunks, parts)
        ]
    expected = [
        (doc_id, start // 512, ids[start : start + 512])
        for doc_id, ids in (
            (doc_id, [*encode(text), 1]) for doc_id, text in EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 512)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_packing_is_near_optimal(spark, data_dirs, sample, encode):
    packed = queries.packed_pieces(spark, data_dirs["sample"]).toArrow()
    expected = []
    for row in sample("documents"):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        for index, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (row["doc_id"], index, index * 4096, len(chunk), zlib.crc32(chunk))
            )
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    n_sequences = count_sequences(
        collect_rows(packed.select(["sequence_id", "offset", "length"])), 4096
    )
    assert n_sequences <= sum(row[3] for row in expected) / 4096 + 2
