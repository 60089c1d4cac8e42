"""Document quality classifier that scores surface-level text features with an additive model."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.sql import quote
from firstlook.llm import words as wordlib
from firstlook.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from firstlook.llm.arrays import lengths_to_bounds, segment_sum, slice_by_bytes
from firstlook.llm.tables import select_id_and_text, limit_arrow_batch_size
from firstlook.llm.words import Lexicon, Words, WordSplitter, window_hashes
from firstlook.operators.reshape import aggregate
from firstlook.storage.scratch import checkpoint_and_measure

# Feature names, ordered by their index in the model.
FEATURES = (
    "log_words",
    "word_length",
    "log_words_per_line",
    "capital_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "stop_word_share",
    "distinct_word_share",
    "distinct_triple_share",
    "stutter_share",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 100_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a binary classifier for ``label_col``, joining labels to documents on ``doc_id``.

    Trains on at most ``max_examples`` labelled documents, sampled by a hash of their id. Features
    are computed on the executors, so no text is collected to the driver. Labels are ignored if they
    are null, not 0 or 1, conflict for the same id, or have no matching document. Duplicate ids
    count once. With no training examples, the model always predicts 0.5.
    """
    texts = limit_arrow_batch_size(select_id_and_text(documents))
    binary_labels = labels.selectExpr(
        "doc_id", f"int({quote(label_col)}) AS mark"
    ).filter("mark IN (0, 1)")
    valid_labels, metrics = checkpoint_and_measure(
        aggregate(
            binary_labels, ["doc_id"], "min(mark) AS label", "max(mark) AS highest"
        )
        .filter("label = highest")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .selectExpr(
            "doc_id", "label", f"xxhash64(doc_id) / {float(2**64)}D + 0.5D AS draw"
        ),
        rows="count(*)",
    )
    # Sample down to roughly max_examples first, so the exact limit has few rows to process.
    fraction = max_examples / max(metrics["rows"], 1)
    sample = (
        valid_labels.filter(F.col("draw") <= fraction)
        .orderBy("draw")
        .limit(max_examples)
        .drop("draw")
    )
    features_df = texts.join(F.broadcast(sample), "doc_id").mapInArrow(
        _extract_features, "doc_id bigint, label int, features array<double>"
    )
    examples = aggregate(
        features_df, ["doc_id", "label"], "min(features) AS features"
    ).toArrow()
    examples = examples.sort_by("doc_id")
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)),
        examples["label"].to_numpy(),
        boosting_params,
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the predicted probability of label 1.

    The score depends only on the full ``text``, with null treated as empty. Other columns are
    preserved and no shuffle is needed.
    """
    return limit_arrow_batch_size(documents).withColumn(
        output_col, _build_score_column(model)
    )


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that :func:`score_quality` scores at least ``min_score``, adding no columns."""
    return limit_arrow_batch_size(documents).filter(
        _build_score_column(model) >= min_score
    )


class TextStatistics:
    """Feature extractor for :data:`FEATURES`. Reuse one instance per task."""

    def __init__(self) -> None:
        self._splitter = WordSplitter()
        self._stop_words = Lexicon(wordlib.STOP_WORDS)

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text.

        Ratios with a zero denominator are 0, except for the distinct ratios, which are 1.
        """
        parts = [
            self._describe(self._splitter.split(texts[row_slice].to_pylist()))
            for row_slice in slice_by_bytes(texts, wordlib.BATCH_BYTES)
        ]
        return np.concatenate([np.empty((0, len(FEATURES))), *parts])

    def _describe(self, words: Words) -> np.ndarray:
        n_chars = np.maximum(np.diff(words.char_bounds) - 1, 1)
        n_words = np.diff(words.bounds)

        def count_chars(char_class: int) -> np.ndarray:
            return np.diff(
                np.flatnonzero(words.classes == char_class).searchsorted(
                    words.char_bounds
                )
            )

        def mean_per_word(values: np.ndarray) -> np.ndarray:
            return segment_sum(values, words.bounds) / np.maximum(n_words, 1)

        repeats_previous = np.append(words.hashes == np.roll(words.hashes, 1), False)
        repeats_previous[words.bounds] = False
        trigrams, _, trigram_bounds = window_hashes(words.hashes, words.bounds, 3)
        features = {
            "log_words": np.log1p(n_words),
            "word_length": mean_per_word(words.ends - words.starts),
            "log_words_per_line": np.log1p(n_words / count_chars(wordlib.NEWLINE)),
            "capital_share": count_chars(wordlib.CAPITAL) / n_chars,
            "digit_share": count_chars(wordlib.DIGIT) / n_chars,
            "symbol_share": count_chars(wordlib.SYMBOL) / n_chars,
            "punctuation_share": count_chars(wordlib.PUNCTUATION) / n_chars,
            "stop_word_share": mean_per_word(self._stop_words.contains(words.hashes)),
            "distinct_word_share": _distinct_ratio(words.hashes, words.bounds),
            "distinct_triple_share": _distinct_ratio(trigrams, trigram_bounds),
            "stutter_share": mean_per_word(repeats_previous[:-1]),
        }
        return np.column_stack([features[name] for name in FEATURES])


def _distinct_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's ratio of distinct to total hashes, or 1 if it has none."""
    sorted_hashes = hashes.copy()
    for start, stop in pairwise(bounds.tolist()):
        sorted_hashes[start:stop].sort()
    is_duplicate = np.append(sorted_hashes == np.roll(sorted_hashes, 1), False)
    is_duplicate[bounds] = False
    return 1 - segment_sum(is_duplicate[:-1], bounds) / np.maximum(np.diff(bounds), 1)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = TextStatistics()
    for batch in batches:
        bounds = lengths_to_bounds([len(FEATURES)] * len(batch)).astype(np.int32)
        features = pa.ListArray.from_arrays(bounds, extractor.of(batch["text"]).ravel())
        yield batch.select(["doc_id", "label"]).append_column("features", features)


def _build_score_column(model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = TextStatistics()
        for texts in batches:
            yield pa.array(model.probabilities(extractor.of(texts)))

    return score("text")
