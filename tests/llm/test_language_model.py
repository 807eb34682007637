"""Tests that Bloom filter language model scores approximate scores from exact n-gram counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from heatline.llm import bloom, queries
from heatline.llm.language_model import score_texts, train_ngram_model
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def compute_exact_scores(training_texts, rows, order):
    """Return (doc_id, n_tokens, n_known, base_score, score) rows, using None as the end token."""

    def extract_ngrams(text):
        tokens = [None, *corpora.split_on_whitespace(text), None]
        return [
            tuple(tokens[max(0, i - order + 1) : i + 1]) for i in range(1, len(tokens))
        ]

    counts = Counter(
        g[i:]
        for text in training_texts
        for g in extract_ngrams(text)
        for i in range(len(g))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                total_tokens + 0.5 * (len(unigram_counts) + 1)
            )
        context_count = counts[ngram[:-1]]
        return (counts[ngram] + (100 + context_count) * probability(ngram[1:])) / (
            100 + 2 * context_count
        )

    total_tokens, scores = sum(unigram_counts), []
    for doc_id, text, *_ in rows:
        ngrams = extract_ngrams(text)
        base_score = sum(math.log10(probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        scores.append(
            (
                doc_id,
                len(ngrams),
                sum(counts[g[-1:]] > 0 for g in ngrams),
                base_score,
                score,
            )
        )
    return sort_rows(scores)


def assert_scores_close(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    total_error = sum(
        abs(estimated[4] - exact[4]) for estimated, exact in zip(actual, expected)
    )
    assert total_error / sum(row[1] for row in actual) < 0.04


def test_bloom_filter_never_underestimates_and_rarely_overestimates_counts():
    rng = np.random.default_rng(0)
    keys, unseen_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(1.8, len(keys)), 10**12)
    bits = np.frombuffer(bloom.build_shard(keys, counts), np.uint8)
    starts = np.zeros(len(keys), np.int64)
    ratios = (
        bloom.COUNT_BY_LEVEL[bloom.read_levels(bits, starts, starts + len(bits), keys)]
        / counts
    )
    assert (
        ratios.min() > 1 / bloom.QUANTIZATION_BASE
        and np.mean(ratios > bloom.QUANTIZATION_BASE) < 0.015
    )
    assert (
        np.mean(bloom.read_levels(bits, starts, starts + len(bits), unseen_keys) > 0)
        < 0.015
    )


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_scores_match_with_and_without_broadcast(spark, order):
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(i % 30, 200), "a") for i in range(90)
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    model = train_ngram_model(docs.where("source = 'a'"), order)
    actual = collect_sorted_rows(score_texts(docs, model))
    assert_scores_close(
        actual,
        compute_exact_scores([row[1] for row in rows if row[2] == "a"], rows, order),
    )
    assert collect_sorted_rows(score_texts(docs, model, broadcast_bytes=0)) == actual


def test_word_order_affects_score_and_model_size_grows_with_corpus(spark):
    rows = [(i, generate_text(i, 300)) for i in range(100)]
    words = rows[0][1].split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    small_model, large_model = (
        train_ngram_model(documents(spark, rows[:n])) for n in (20, 100)
    )
    original, shuffled = collect_sorted_rows(
        score_texts(documents(spark, [rows[0], (1, shuffled_text)]), large_model)
    )
    assert original[3] == pytest.approx(shuffled[3]) and original[4] > shuffled[4] + 100
    assert large_model.n_bytes > 4 * small_model.n_bytes


def test_texts_are_materialized_in_small_row_groups(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    text_expr = "array_join(transform(sequence(1, 500), i -> sha2(concat(id, '-', i), 512)), ' ')"
    docs = spark.range(800, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    scores_df = score_texts(
        docs, train_ngram_model(docs.where("doc_id < 8")), broadcast_bytes=0
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_known") == [
        (i, 501 if i < 8 else 1) for i in range(800)
    ]
    metadata = [
        pq.read_metadata(file)
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    ]
    row_group_sizes = [
        m.row_group(i).total_byte_size
        for m in metadata
        for i in range(m.num_row_groups)
    ]
    assert max(row_group_sizes) < 20 << 20


def test_large_model_is_not_broadcast(spark, monkeypatch):
    docs = documents(spark, [(i, generate_text(i, 50)) for i in range(5)])
    model = train_ngram_model(docs)
    expected = collect_sorted_rows(score_texts(docs, model))
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda _: pytest.fail("Broadcast.")
    )
    assert (
        collect_sorted_rows(score_texts(docs, replace(model, n_bytes=150 << 20)))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_empty_tables(spark, broadcast_bytes):
    docs = documents(spark, [(1, "two words"), (2, None)])
    model = train_ngram_model(docs.limit(0), order=3)
    assert collect_sorted_rows(score_texts(docs, model, broadcast_bytes)) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert score_texts(docs.limit(0), model, broadcast_bytes).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    rows = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    scores = queries.language_model_scores(spark, sample_dir).collect()
    actual = sort_rows(
        (r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in scores
    )
    assert_scores_close(actual, compute_exact_scores(training_texts, rows, 2))
    assert {r.train_tokens for r in scores} == {
        sum(r.n_tokens for r in scores if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
