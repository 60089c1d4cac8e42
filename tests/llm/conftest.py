"""Fixtures for small test corpora. All text is synthetic."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from firstlook.llm.queries import VOCABULARY_FILE
from firstlook.llm.tokens import get_tokenizer_path

# Column names that the operators use internally, added to their inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = "row id ids size start score spans text_key group_id root parts position vector".split()


@pytest.fixture(scope="session")
def clashing() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds columns whose names could conflict with operator internals."""

    def add_conflicting_columns(df: DataFrame) -> DataFrame:
        names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
        return df.selectExpr(
            "*", *(f"'other' AS {name}" for name in names), "1 AS `a.b`"
        )

    return add_conflicting_columns


@pytest.fixture(scope="session")
def corpus(table, clashing) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds documents from (id, text) pairs, plus conflicting columns."""
    return lambda rows: clashing(table("doc_id bigint, text string", list(rows)))


@pytest.fixture(scope="session")
def sample(data_dirs) -> Callable[[str], list[dict]]:
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(
        Path(data_dirs["sample"], f"{name}.parquet")
    ).to_pylist()


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return get_tokenizer_path(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def encode(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a whole text's token ids from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
