"""Exact corpus token statistics, derived from a histogram of token lengths.

Texts are encoded once. Totals, quantiles and truncation statistics for any context limit are then
computed from the histogram's suffix sums. Persist the histogram to reuse it across queries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstlook.functions.sql import CUMULATIVE_FRAME, literal
from firstlook.llm.tokens import encode_documents
from firstlook.operators.reshape import aggregate
from firstlook.storage.scratch import checkpoint

# Suffix sums are computed within length buckets of this width, then across the bucket totals.
_LENGTH_BUCKET_WIDTH = 4096


def compute_length_histogram(
    documents: DataFrame, tokenizer: str, end_id: int | None = None
) -> DataFrame:
    """Return one row per distinct token ``length``, with its ``n_documents`` and suffix sums.

    ``documents_at_least`` and ``tokens_at_least`` cover documents of that length or longer.
    ``tokens_kept`` and ``tokens_cut`` count the tokens retained and truncated by a context limit
    of that length, and ``share_within`` is the fraction of documents that fit within it.

    Duplicate rows are counted. A null or empty text has no tokens other than ``end_id``, if set.
    Empty input produces no rows.
    """
    lengths = encode_documents(documents, tokenizer, end_id).selectExpr(
        "n_tokens AS length"
    )
    counts = checkpoint(
        aggregate(lengths, ["length"], "count(*) AS n_documents")
    ).selectExpr(
        "*",
        "length * n_documents AS n_tokens",
        f"length div {_LENGTH_BUCKET_WIDTH} AS stretch",
    )
    bucket_window = f"OVER (ORDER BY stretch DESC {CUMULATIVE_FRAME})"
    bucket_totals = aggregate(
        counts, ["stretch"], "sum(n_documents) AS documents", "sum(n_tokens) AS tokens"
    ).selectExpr(
        "stretch",
        f"sum(documents) {bucket_window} - documents AS documents_beyond",
        f"sum(tokens) {bucket_window} - tokens AS tokens_beyond",
        "sum(documents) OVER () AS all_documents",
        "sum(tokens) OVER () AS all_tokens",
    )
    length_window = (
        f"OVER (PARTITION BY stretch ORDER BY length DESC {CUMULATIVE_FRAME})"
    )
    suffix_sums = counts.join(bucket_totals, "stretch").selectExpr(
        "*",
        f"documents_beyond + sum(n_documents) {length_window} AS documents_at_least",
        f"tokens_beyond + sum(n_tokens) {length_window} AS tokens_at_least",
    )
    truncated_tokens = "(tokens_at_least - length * documents_at_least)"
    return suffix_sums.selectExpr(
        "length",
        "n_documents",
        "documents_at_least",
        "tokens_at_least",
        f"all_tokens - {truncated_tokens} AS tokens_kept",
        f"{truncated_tokens} AS tokens_cut",
        "(all_documents - documents_at_least + n_documents) / all_documents AS share_within",
    )


def compute_corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with ``n_documents``, ``n_tokens`` and ``longest`` (null for empty input)."""
    return histogram.selectExpr(
        f"{_suffix_sum_expr('documents', 0)} AS n_documents",
        f"{_suffix_sum_expr('tokens', 0)} AS n_tokens",
        "max(length) AS longest",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``probability``, find the minimum ``length`` covering that fraction of documents."""
    return _aggregate_to_rows(
        histogram,
        [
            f"{fraction} AS probability, min(length) FILTER (WHERE share_within >= {fraction}) AS length"
            for fraction in (
                literal(float(probability)) for probability in probabilities
            )
        ],
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``."""
    row_exprs = []
    for limit in limits:
        truncated_docs = _suffix_sum_expr("documents", limit + 1)
        truncated_tokens = (
            f"({_suffix_sum_expr('tokens', limit + 1)} - {limit}L * {truncated_docs})"
        )
        row_exprs.append(
            f"{limit}L AS context_limit, {truncated_docs} AS documents_cut, {truncated_tokens} AS tokens_cut, "
            f"{_suffix_sum_expr('tokens', 0)} - {truncated_tokens} AS tokens_kept"
        )
    return _aggregate_to_rows(histogram, row_exprs)


def _suffix_sum_expr(metric: str, min_length: int) -> str:
    """Build SQL for the suffix sum at ``min_length``, which need not appear in the histogram.

    Suffix sums are non-increasing, so ``max`` selects the first one at or above that length.
    """
    return f"coalesce(max({metric}_at_least) FILTER (WHERE length >= {min_length}L), 0)"


def _aggregate_to_rows(histogram: DataFrame, row_exprs: list[str]) -> DataFrame:
    if not row_exprs:
        raise ValueError("ask for at least one value")
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    return histogram.selectExpr(f"array({structs}) AS answers").selectExpr(
        "inline(answers)"
    )
