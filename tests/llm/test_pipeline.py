"""Tests for the corpus pipeline stages on sample data, edge cases and empty tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from heatline.llm.queries import read_corpus_table
from heatline.llm.token_shards import read_token_store
from heatline.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_quality_classifier import LOW_QUALITY_DOCS, HIGH_QUALITY_DOCS

BENCHMARK_QUESTION = generate_text(9000, 20)


def write_reference_tables(spark, data_dir, trusted_ids):
    labels = [(doc_id, 1) for doc_id in trusted_ids] + [
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    long_text = generate_text(9001, 1500)
    duplicates = [
        (2000, HIGH_QUALITY_DOCS[0][1]),
        (2001, long_text),
        (2002, f"{long_text} More."),
    ]
    contaminated = [(3000, f"{generate_text(9002, 60)} {BENCHMARK_QUESTION}")]
    rows = [
        (i, text, f"s{i % 4}")
        for i, text in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + duplicates + contaminated
    ] + EDGE_CASE_ROWS
    write_reference_tables(spark, tmp_path, [*range(100, 520, 2), 2001, 2002])
    docs = input_docs = corpora.with_conflicting_columns(documents(spark, rows))

    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )
        if name != "token_output":
            corpora.assert_columns_preserved(docs, input_docs)
    filtered, deduplicated, decontaminated, mixed, stored = stage_id_counts

    def exclude_edge_cases(doc_ids):
        return set(doc_ids) - {row[0] for row in EDGE_CASE_ROWS}

    assert exclude_edge_cases(filtered) == {
        doc_id for doc_id, _ in HIGH_QUALITY_DOCS + duplicates + contaminated
    }
    assert exclude_edge_cases(filtered - deduplicated) == {2000, 2002} and set(
        deduplicated - decontaminated
    ) == {3000}
    assert (
        set(mixed) < set(decontaminated)
        and max(mixed[doc_id] for doc_id, _ in HIGH_QUALITY_DOCS) > 1
    )
    assert stored == mixed


@pytest.mark.parametrize("stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix])
def test_texts_are_shuffled_once_with_auto_broadcast_disabled(
    spark, sample_dir, settings, stage
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = corpora.get_physical_plan(
        stage(spark, read_corpus_table(spark, sample_dir), sample_dir)
    )
    plan_above_text_scan = plan[
        : re.search(r"FileScan parquet \[doc_id#\w+,text#", plan).start()
    ]
    assert plan_above_text_scan.count("Exchange") == 1


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    write_reference_tables(spark, tmp_path, [])
    documents(spark, EDGE_CASE_ROWS).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_writes_sample_corpus_to_specified_token_store(spark, sample_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path / "store"))
    columns = ["doc_id", "start", "n_tokens"]
    assert result_df.count() > 500
    stored_df = read_token_store(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(result_df, *columns) == collect_sorted_rows(
        stored_df, *columns
    )
