"""Tests for the quality classifier and its held-out accuracy. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa

from firstlook.llm import queries
from firstlook.llm.additive_model import BoostingParams, fit_additive_model
from firstlook.llm.quality import (
    TextStatistics,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support.compare import get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    accuracies = []
    for n_pairs in (0, 1):
        model = fit_additive_model(
            features[:2000], labels[:2000], BoostingParams(pairs=n_pairs)
        )
        accuracies.append(
            ((model.probabilities(features[2000:]) >= 0.5) == labels[2000:]).mean()
        )
    assert (1, 3) in model.tables
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_features_are_independent_of_batching():
    texts = ["same", "same", *(text for _, text in EDGE_CASE_ROWS)]
    unbatched = [
        TextStatistics().of(pa.array([text], pa.string()))[0] for text in texts
    ]
    batched = TextStatistics().of(pa.array(texts))
    assert np.isfinite(batched).all() and (batched == np.array(unbatched)).all()


def test_drops_low_quality_text_and_scores_edge_case_rows(corpus, table):
    rows = [
        (n, generate_text(n, 50) if n % 2 else generate_text(n, 50).replace(" ", "## "))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 1),
        (5000, 0),
    ]
    documents = corpus(rows + EDGE_CASE_ROWS)
    model = fit_quality_model(documents, table(LABELS_SCHEMA, labels), max_examples=60)
    filtered = drop_low_quality(documents, model)
    assert (
        filtered.columns == documents.columns
        and "Exchange" not in get_physical_plan(filtered)
    )
    assert (
        sorted(collect_rows(filtered.filter("doc_id < 900").select("doc_id", "text")))
        == rows[1::2]
    )
    scores = [
        score
        for [score] in collect_rows(
            score_quality(corpus(EDGE_CASE_ROWS), model).select("score")
        )
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


def test_score_defaults_to_one_half_without_training_data(corpus, table):
    model = fit_quality_model(corpus([]), table(LABELS_SCHEMA, []))
    assert collect_rows(
        score_quality(corpus([(1, "text")]), model).select("score")
    ) == [(0.5,)]
    assert score_quality(corpus([]), model).isEmpty()


def test_held_out_accuracy_on_sample(spark, data_dirs, sample):
    labels = {row["doc_id"]: row["quality"] for row in sample("labels")}
    scored = collect_rows(queries.quality_scores(spark, data_dirs["sample"]))
    assert len(scored) == len(sample("documents"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in scored
    )
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert np.mean(correct) >= 0.97
