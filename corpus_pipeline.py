"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. All stages except the last return documents. Each result is written to
shared storage and read back, so losing an executor recomputes at most part of one stage.

All stages treat null text as empty, process the full text, and return empty output for empty input.
Exact duplicate rows are deduplicated. Stages that compare documents treat remaining rows with the
same id as one document and pass through rows with a null id. Other columns are kept until packing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from firstlook.llm.credentials import redact_credentials
from firstlook.llm.decontamination import drop_contaminated
from firstlook.llm.near_duplicates import drop_near_duplicates
from firstlook.llm.packing import assemble_sequences, pack_best_fit
from firstlook.llm.quality import drop_low_quality
from firstlook.llm.queries import MAX_SEQUENCE_LENGTH, document_pieces, quality_model
from firstlook.llm.tables import read_corpus_table
from firstlook.session import get_session
from firstlook.storage.output import publish
from firstlook.storage.scratch import new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials in every document."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each tokenized document chunk a position in a training sequence."""
    return pack_best_fit(document_pieces(docs), MAX_SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Publish a corpus folder's training sequences as the table ``sequences``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    publish(
        arguments.output,
        sequences=assemble_sequences(run(get_session(), arguments.corpus)),
    )


if __name__ == "__main__":
    main()
