"""Tests for benchmark contamination detection. The questions here are synthetic."""

import re

import pytest

from firstlook.llm import decontamination, queries
from firstlook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from firstlook.operators import skew
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} every morning and {} walks {}. How much farther does {} walk than {}?"
)
LONG_ITEM = generate_text(7, 80)

BENCHMARK = [
    (1, QUESTION_TEMPLATE.format("Ana", "12 km", "Ben", "5 km", "Ana", "Ben")),
    (2, LONG_ITEM),
    (2, LONG_ITEM),
    (3, "which planet spins the fastest today"),
    (4, "the same row"),
    (5, None),
]


def embed_in_prose(text: str) -> str:
    return f"{generate_text(1, 36)} {text} {generate_text(2, 36)}"


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["small benchmark", "large benchmark"]
)
def test_detects_copies_and_consistent_substitutions(
    corpus, table, clashing, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(decontamination, "FILTER_WORDS", 1)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    texts = {
        10: BENCHMARK[0][1],
        11: BENCHMARK[0][1].upper().replace(" ", "!! "),
        12: QUESTION_TEMPLATE.format(
            "Mary Lou", "3.5 miles", "Kim", "twenty two miles", "Mary Lou", "Kim"
        ),
        13: QUESTION_TEMPLATE.format("Eve", "3 miles", "Kim", "2 miles", "Joe", "Sam"),
        14: QUESTION_TEMPLATE.format("Eve", "3 miles", "Eve", "2 hours", "Eve", "Eve"),
        15: " ".join(LONG_ITEM.split()[25:45]),
        16: " ".join(LONG_ITEM.split()[25:35]),
        17: "Which planet spins the fastest today?",
    }
    rows = [(doc_id, embed_in_prose(text)) for doc_id, text in texts.items()]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (18, f"{generate_text(3, 40_000)}. {LONG_ITEM}"),
        (None, LONG_ITEM),
    ]
    assert_same_rows(
        find_leaks(corpus(rows), clashing(table(ITEMS_SCHEMA, BENCHMARK))),
        [
            (10, 1, 19, True),
            (11, 1, 19, True),
            (12, 1, 19, False),
            (15, 2, 20, True),
            (17, 3, 6, True),
            (18, 2, 80, True),
        ],
    )


def test_preserves_uncontaminated_rows(corpus, table):
    documents = corpus([(1, LONG_ITEM), *EDGE_CASE_ROWS])
    decontaminated = drop_contaminated(documents, table(ITEMS_SCHEMA, BENCHMARK))
    assert decontaminated.columns == documents.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_inputs(corpus, table):
    assert flag_contaminated(corpus([]), table(ITEMS_SCHEMA, BENCHMARK)).isEmpty()
    assert_same_rows(
        flag_contaminated(corpus([(1, "text")]), table(ITEMS_SCHEMA, [])),
        [(1, False, 0, 0)],
    )


def test_flags_sample_documents_containing_full_benchmark_items(
    spark, data_dirs, sample
):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, sample("benchmark")))
    texts = {row["doc_id"]: normalize_text(row) for row in sample("documents")}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flagged = queries.benchmark_leaks(spark, data_dirs["sample"])
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)
