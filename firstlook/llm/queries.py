"""Predefined queries over a corpus directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.sql import literal_list
from firstlook.llm import (
    credentials,
    decontamination,
    extraction,
    near_duplicates,
    packing,
    quality,
    search,
    token_counts,
    token_store,
)
from firstlook.llm.additive_model import AdditiveModel
from firstlook.llm.tables import read_corpus_table
from firstlook.llm.tokens import get_tokenizer_path
from firstlook.storage.scratch import new_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 4096

# Hold out a third of the labels from training to evaluate the classifier.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(
        documents, quality_model(documents, data_dir)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def quality_model(documents: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit a quality classifier on ``documents``, excluding the corpus's held-out labels."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(f"NOT ({IS_HELD_OUT})"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    vectors = search.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return search.top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a digest of the strong ones.

    A strong span covers the full match, so an assignment starts at its keyword.
    """

    def format_spans_expr(spans_expr: str) -> str:
        span_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans_expr}, span -> {span_expr}), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, span -> span.kind = '{pattern.name}'))) AS n_{pattern.name}"
        for pattern in credentials.CREDENTIAL_PATTERNS
        if pattern.is_strong
    ]
    pattern_names = literal_list(
        pattern.name for pattern in credentials.CREDENTIAL_PATTERNS
    )
    sorted_spans_expr = f"""sort_array(transform(spans, span -> struct(
        if(span.is_strong, span.match_start, span.start) AS start,
        array_position(array({pattern_names}), span.kind) AS kind_no,
        span.end AS end, span.kind AS kind, span.is_strong AS is_strong)))"""
    scanned = credentials.scan_credentials(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scanned.selectExpr("doc_id", f"{sorted_spans_expr} AS spans").selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_expr('filter(spans, span -> span.is_strong)')}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's placement."""
    chunks = document_pieces(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_best_fit(chunks.drop("ids"), MAX_SEQUENCE_LENGTH)


def document_pieces(documents: DataFrame) -> DataFrame:
    """Encode documents with EOS id 1, chunk them to fit a sequence, and add token id checksums."""
    chunks = packing.chunk_documents(
        documents, get_tokenizer_path(VOCABULARY_FILE), MAX_SEQUENCE_LENGTH, 1
    )
    return chunks.selectExpr("*", "crc32(ids) AS ids_crc32")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the tokens kept and truncated at each length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return token_counts.compute_length_histogram(
        documents, get_tokenizer_path(VOCABULARY_FILE)
    )


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents with EOS id 2, write them as wavelet matrix shards, and read them back."""
    store = token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_folder(spark, "tokens"),
        get_tokenizer_path(VOCABULARY_FILE),
        end_id=2,
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
