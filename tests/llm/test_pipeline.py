"""End-to-end tests for the corpus pipeline. The texts and the password are synthetic."""

import zlib

import numpy as np

import corpus_pipeline
from firstlook.llm.tables import SCHEMAS
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_same_rows


def write_corpus(table, data_dir, **rows_by_table: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(SCHEMAS[name], rows_by_table.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_packs_only_clean_deduplicated_and_redacted_text(
    spark, table, tmp_path, encode
):
    clean_texts = {n: generate_text(n, 150) for n in range(40)}
    low_quality_texts = {
        n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(40, 70)
    }
    texts = clean_texts | low_quality_texts
    texts |= {
        100: clean_texts[1],
        101: clean_texts[2] + " and more",
        102: f"{generate_text(102, 99)} {generate_text(500, 30)}",
    }
    texts[103] = f"{generate_text(103, 150)} password=madeupword"
    data_dir = write_corpus(
        table,
        tmp_path,
        documents=[
            (doc_id, text, None, None, len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in clean_texts), None) for doc_id in range(60)],
        benchmark=[(0, generate_text(500, 30))],
    )
    expected = clean_texts | {103: f"{generate_text(103, 150)} password=[REDACTED]"}
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids_crc32"),
        [
            (doc_id, zlib.crc32(np.array([*encode(text), 1], "<u4")))
            for doc_id, text in expected.items()
        ],
    )


def test_empty_corpus_passes_through_all_stages(spark, table, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(table, tmp_path)).isEmpty()


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(
    spark, table, corpus, tmp_path
):
    data_dir = write_corpus(table, tmp_path, benchmark=[(0, generate_text(500, 30))])
    stage_df = documents = corpus(EDGE_CASE_ROWS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == documents.dtypes
        stage(spark, stage_df, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_df = spark.read.parquet(f"{data_dir}/{name}")
    expected_ids = {(doc_id,) for doc_id, text in EDGE_CASE_ROWS if text != ""}
    assert_same_rows(stage_df.filter("piece = 0").select("doc_id"), expected_ids)
