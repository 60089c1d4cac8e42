"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from firstlook.llm import components, linking, near_duplicates, queries
from firstlook.llm.linking import link_within_groups
from firstlook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from firstlook.llm.probminhash import Shingles, compute_signatures
from firstlook.llm.words import WordSplitter
from firstlook.operators import skew
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import inject_task_failures


def count_shingles(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n
        / sum(m * max(a / weight_x, b / weight_y) for (a, b), m in weight_pairs.items())
        for (weight_x, weight_y), n in weight_pairs.items()
        if weight_x and weight_y
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    counts = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, ids in inverted_index.items():
        for a, b in combinations(ids, 2):
            overlaps[a, b] += counts[a][shingle]
    # Similarity is bounded above by the fraction of one text's shingles that occur in the other.
    totals = {doc_id: shingles.total() for doc_id, shingles in counts.items()}
    candidates = [
        (a, b) for (a, b), weight in overlaps.items() if 2 * weight > totals[a]
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
    ]
    return [
        (node, root, node != root)
        for node, root in find_connected_components(counts, edges).items()
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}"
    return " ".join(words)


def test_signatures_estimate_weighted_similarity():
    line = generate_text(1, 12) + " "
    body = generate_text(2, 60)
    texts = [
        line * 9 + body,
        line * 2 + body,
        line * 9 + generate_text(3, 60),
        apply_random_edits(body, 2, 0),
        body,
    ]
    shingles = Shingles.of(WordSplitter().split(texts), 5)
    signatures = compute_signatures(shingles, 4000)
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            count_shingles(texts[a]), count_shingles(texts[b])
        )
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )
    unbatched = compute_signatures(Shingles.of(WordSplitter().split([body]), 5), 4000)
    assert (unbatched[0] == signatures[-1]).all()


def test_groups_exceeding_block_size_match_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    revisions = [generate_text(3, 120)]
    for step in range(15):
        revisions.append(apply_random_edits(revisions[-1], 2, step))
    texts = [
        *(apply_random_edits(generate_text(1, 200), 1, seed) for seed in range(50)),
        *(apply_random_edits(generate_text(1, 200), 4, seed) for seed in range(50, 70)),
        *(apply_random_edits(generate_text(2, 150), 2, seed) for seed in range(40)),
        *revisions,
        *[generate_text(4, 30)] * 30,
        *(
            generate_text(5, 60) + " " + generate_text(seed, 25)
            for seed in range(10, 40)
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        cluster_near_duplicates(corpus(rows)), brute_force_near_duplicates(rows)
    )


def test_shared_boilerplate_does_not_create_large_candidate_groups(corpus, monkeypatch):
    max_group_sizes = []

    def spy_link_within_groups(members, *args):
        max_group_sizes.extend(
            collect_rows(members.groupBy("group_id").count().selectExpr("max(count)"))[
                0
            ]
        )
        return link_within_groups(members, *args)

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    monkeypatch.setattr(near_duplicates, "link_within_groups", spy_link_within_groups)
    rows = [
        (
            n,
            f"{generate_text(0, 80)} {apply_random_edits(generate_text(1 + n // 2, 120), 1, n)}",
        )
        for n in range(1200)
    ]
    expected = [(n, n - n % 2, n % 2 == 1) for n, _ in rows]
    assert_same_rows(cluster_near_duplicates(corpus(rows)), expected)
    assert max(max_group_sizes) <= 8


def test_large_near_duplicate_group_skips_cross_block_comparisons(corpus, monkeypatch):
    link_blocks = linking._link_blocks
    cross_block_counts = []

    def spy_link_blocks(block_rows, *args):
        cross_block_counts.append(block_rows.filter("other_block > 0").count())
        return link_blocks(block_rows, *args)

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    monkeypatch.setattr(linking, "_link_blocks", spy_link_blocks)
    rows = [(doc_id, f"{generate_text(0, 200)} x{doc_id}") for doc_id in range(200)]
    assert_same_rows(
        cluster_near_duplicates(corpus(rows)), [(n, 0, n > 0) for n, _ in rows]
    )
    assert cross_block_counts == [0] * 4


def test_handles_edge_case_rows(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (910, "The same, ROW twice!"),
        (911, "twice the same row"),
        (912, apply_random_edits(generate_text(906, 30_000), 100, 0)),
        (913, "???"),
    ]
    documents = corpus(rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = {(doc_id,) for doc_id, _ in rows if doc_id not in (902, 910, 912)}
    assert_same_rows(deduplicated.select("doc_id"), expected)


def test_row_deduplication_shuffles_only_duplicate_ids(corpus, monkeypatch):
    unique_rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)] + [
        (None, "a"),
        (None, "b"),
    ]
    documents = corpus([*unique_rows, unique_rows[3], (None, "a")])
    shuffled_ids = []
    drop_duplicates = type(documents).dropDuplicates

    def spy_drop_duplicates(df, *keys):
        shuffled_ids.extend(collect_rows(df.select("doc_id")))
        return drop_duplicates(df, *keys)

    monkeypatch.setattr(type(documents), "dropDuplicates", spy_drop_duplicates)
    assert_same_rows(
        drop_near_duplicates(documents).select("doc_id", "text"), unique_rows
    )
    assert Counter(shuffled_ids) == {(3,): 2, (None,): 3}


def test_task_retries_do_not_change_clusters(corpus):
    rows = [
        (doc_id, apply_random_edits(generate_text(doc_id % 3, 200), 1, doc_id))
        for doc_id in range(12)
    ]
    documents = inject_task_failures(corpus(rows).select("doc_id", "text"))
    assert_same_rows(
        cluster_near_duplicates(documents), brute_force_near_duplicates(rows)
    )


def test_empty_corpus_produces_no_clusters(corpus):
    assert cluster_near_duplicates(corpus([])).isEmpty()


def test_finds_connected_components_across_partitions(table, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    ids = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:150], ids[1:150]),
        *((ids[150], neighbor) for neighbor in ids[151:300]),
    ]
    edges += zip(ids[300::2], ids[301::2])
    edges_df = table(
        "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        pair
        for pair in find_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(components.connected_components(edges_df), expected)


def test_sample_clusters_match_brute_force(spark, data_dirs, sample):
    actual = collect_rows(queries.duplicate_classes(spark, data_dirs["sample"]))
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    assert sorted(actual) == sorted(brute_force_near_duplicates(rows))
