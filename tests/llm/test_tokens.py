"""Tests for encoding, token counts and the token store against whole-text tokenization."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from firstlook.llm import queries, token_counts, tokens
from firstlook.llm.token_store import Shard, TokenStore, write_token_store
from firstlook.llm.wavelet import WaveletMatrix
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import inject_task_failures

ROWS = [(-n, generate_text(n, n * 7 % 90)) for n in range(60)] + EDGE_CASE_ROWS


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer_json = Path(tokens.get_tokenizer_path(name)).read_text("utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    reference = tokens.Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    fragments = [
        *"aZ7'sΣİ温\U0001f3e0 ,.\n\t\x0b\x1c\x85\xa0",
        "<|endoftext|>",
        "  ",
        "the",
    ]
    fragments += [*'!"#-_?ß', "<|ENDOFTEXT|>", "'S"]
    for alphabet in [
        fragments,
        [*fragments, "\N{COMBINING ACUTE ACCENT}", "\N{EN QUAD}"],
    ] * 3:
        texts = [
            "".join(rng.choice(alphabet, rng.integers(20))) for _ in range(200)
        ] + [None]
        ids, offsets = encoder.encode(pa.array(texts)[3:], end_id=9)
        for text, token_ids in zip(
            texts[3:], np.split(ids, offsets[1:-1]), strict=True
        ):
            assert token_ids.tolist() == [
                *reference.encode(text or "", add_special_tokens=False).ids,
                9,
            ]


def test_encoder_matches_reference_tokenizer_on_unicode_letters(vocabulary, encode):
    letters = [
        char for char in map(chr, range(0x20000)) if char.islower() or char.isupper()
    ]
    texts = [f"{char} a{char}! {char}B., A{char}'S" for char in [*letters, *"ǅ温ʰ"]]
    ids, offsets = tokens.Encoder(Path(vocabulary).read_text("utf-8")).encode(
        pa.array(texts)
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_computes_totals_quantiles_and_truncation_from_histogram(
    corpus, vocabulary, encode
):
    lengths = np.array([len(encode(text)) for _, text in ROWS])
    histogram = token_counts.compute_length_histogram(corpus(ROWS), vocabulary)

    def count_truncated(limit: int) -> int:
        return int(np.maximum(lengths - limit, 0).sum())

    total = int(lengths.sum())
    assert_same_rows(
        histogram.select("length", "n_documents", "tokens_kept", "tokens_cut"),
        [
            (n, int(sum(lengths == n)), total - count_truncated(n), count_truncated(n))
            for n in set(lengths.tolist())
        ],
    )
    assert collect_rows(token_counts.compute_corpus_totals(histogram)) == [
        (len(ROWS), total, lengths.max())
    ]
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 17, 4096, 10**9]
    assert collect_rows(
        token_counts.compute_length_quantiles(histogram, quantiles)
    ) == [(q, np.quantile(lengths, q, method="inverted_cdf")) for q in quantiles]
    assert collect_rows(token_counts.compute_truncation_totals(histogram, limits)) == [
        (
            limit,
            sum(lengths > limit),
            count_truncated(limit),
            total - count_truncated(limit),
        )
        for limit in limits
    ]


def test_empty_corpus_produces_no_tokens(corpus, vocabulary, tmp_path):
    histogram = token_counts.compute_length_histogram(corpus([]), vocabulary)
    assert collect_rows(token_counts.compute_corpus_totals(histogram)) == [(0, 0, None)]
    assert (
        write_token_store(corpus([]), str(tmp_path / "new"), vocabulary)
        .documents()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(0, 1), (1, 1), (512, 2), (70_000, 70_000)]
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    ids = np.random.default_rng(0).zipf(1.2, length) % alphabet
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [0, 1, 2, *ids[:3].tolist(), 2**20, -1]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.rank(token, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]


def test_token_store_lookups_are_correct_after_task_retries(
    spark, corpus, vocabulary, encode, tmp_path
):
    store_dir = str(tmp_path / "store")
    documents = inject_task_failures(corpus(ROWS).drop("a.b"))
    write_token_store(documents, store_dir, vocabulary, end_id=2, shard_tokens=700)
    store = TokenStore(spark, store_dir)
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    encoded = [(doc_id, [*encode(text), 2]) for doc_id, text in sorted_rows]
    starts = list(accumulate((len(ids) for _, ids in encoded), initial=0))
    stream = [token for _, ids in encoded for token in ids]
    assert store.manifest.count() > 5
    assert_same_rows(
        store.documents(),
        [
            (doc_id, start, len(ids), token_ids_to_bytes(ids))
            for (doc_id, ids), start in zip(encoded, starts)
        ],
    )
    assert_same_rows(store.tokens_between(650, 1500), list(enumerate(stream))[650:1500])
    query_tokens = [2, stream[0], 99_999]
    assert_same_rows(
        store.count(query_tokens),
        [(token, stream.count(token)) for token in query_tokens],
    )
    assert_same_rows(
        store.occurrences(stream[0]),
        [
            (start + offset, doc_id, offset)
            for (doc_id, ids), start in zip(encoded, starts)
            for offset, token in enumerate(ids)
            if token == stream[0]
        ],
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents, store_dir, vocabulary)


def test_rejects_corrupt_shard():
    matrix = WaveletMatrix.build(np.arange(999))
    content = Shard(pa.array([1]), np.array([0, 999]), matrix).to_bytes()
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(b"x" + content[1:])


def test_token_queries_cover_all_sample_documents(spark, data_dirs, sample, encode):
    encoded = sorted(
        (row["doc_id"], [*encode(row["text"]), 2]) for row in sample("documents")
    )
    starts = list(accumulate((len(ids) for _, ids in encoded), initial=0))
    assert_same_rows(
        queries.stored_token_index(spark, data_dirs["sample"]),
        [
            (doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
            for (doc_id, ids), start in zip(encoded, starts)
        ],
    )
    histogram = queries.token_length_histogram(spark, data_dirs["sample"])
    [(n_documents, n_tokens, _)] = collect_rows(
        token_counts.compute_corpus_totals(histogram)
    )
    assert (n_documents, n_tokens) == (len(encoded), starts[-1] - len(encoded))
