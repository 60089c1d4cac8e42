"""Tests for exact top-k search against a brute-force reference."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pytest

from firstlook.catalog import get_query_sql
from firstlook.llm import queries
from firstlook.llm.mtree import MTree, TopKSearch
from firstlook.llm.search import quantise, top_inner_products
from tests.support.compare import assert_same_rows

RNG = np.random.default_rng(0)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

VECTOR_CASES = {
    "one": np.array([[1, 2]]),
    "ties everywhere": RNG.integers(-1, 2, (700, 3)),
    "a third equal": np.concatenate(
        [RNG.integers(-99, 99, (400, 8)), np.full((200, 8), 70)]
    ),
    "lengths far apart": RNG.integers(-9, 9, (500, 6))
    * 10 ** RNG.integers(0, 9, (500, 1)),
}


def brute_force_knn(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids.tolist():
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def search_single_tree(vectors: np.ndarray, page_size: int) -> tuple[TopKSearch, int]:
    ids = np.arange(len(vectors))
    search = TopKSearch(
        MTree.from_bytes(MTree.build(ids, vectors, page_size).to_bytes()), 5
    )
    hits = zip(*(column.tolist() for column in search.run(ids[::13], vectors[::13])))
    expected = [
        (query_id, *hit) for query_id, _, *hit in brute_force_knn(vectors, ids[::13], 5)
    ]
    assert sorted(hits) == sorted(expected)
    return search, len(ids[::13]) * len(ids)


@pytest.mark.parametrize("vectors", VECTOR_CASES.values(), ids=VECTOR_CASES)
def test_mtree_search_matches_brute_force(vectors):
    search_single_tree(vectors, page_size=4)


def test_pruning_skips_most_distance_computations_on_clustered_vectors():
    centroids = RNG.normal(size=(30, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[RNG.integers(30, size=4000)] + RNG.normal(0, 5, (4000, 16))
    search, n_pairs = search_single_tree(vectors.astype(int), page_size=16)
    assert search.distances_computed < n_pairs / 4


def test_sharding_and_query_batching_do_not_change_results(table, clashing):
    vectors = VECTOR_CASES["a third equal"]
    embeddings = quantise(
        clashing(table(EMBEDDINGS_SCHEMA, list(enumerate((vectors / 1024).tolist()))))
    )
    actual = top_inner_products(
        embeddings, embeddings.filter("vec_id % 25 = 0"), 10, 150, 10
    )
    assert_same_rows(actual, brute_force_knn(vectors, np.arange(0, 600, 25), 10))


def test_handles_edge_case_rows(table):
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (1, [1.0, -0.0001]),
        (2, [2.0]),
        (2, [2.0]),
        (3, []),
        (4, [0.0, 1.0, 5.0]),
    ]
    embeddings = quantise(table(EMBEDDINGS_SCHEMA, valid_rows + invalid_rows))
    assert_same_rows(
        top_inner_products(embeddings, embeddings.filter("vec_id = 1")),
        [(1, 1, 2, 1024 * 2048), (1, 2, 3, 0), (1, 3, 4, -1024)],
    )
    empty_df = quantise(table(EMBEDDINGS_SCHEMA, []))
    assert top_inner_products(empty_df, embeddings).isEmpty()
    assert top_inner_products(embeddings, empty_df).isEmpty()


def test_query_matches_reference_sql(spark, data_dirs):
    with duckdb.connect() as conn:
        path = Path(data_dirs["sample"], "embeddings.parquet")
        conn.read_parquet(str(path)).create_view("embeddings")
        expected = conn.sql(get_query_sql(queries.best_matches)).fetchall()
    assert_same_rows(queries.best_matches(spark, data_dirs["sample"]), expected)
