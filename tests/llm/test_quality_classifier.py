"""Tests that the classifier separates high- and low-quality text without negative labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatline.llm import queries
from heatline.llm.pu_learning import estimate_prior, minimise_risk
from heatline.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def generate_corrupted_text(seed):
    """Generate deliberately corrupted test text, using the seed to select the corruption type."""
    words = generate_text(seed, 120).split()
    variants = [
        " ".join(f"{word}$$#" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:4] * 40),
        " ".join(str(zlib.crc32(word.encode())) for word in words),
    ]
    return variants[seed % len(variants)]


HIGH_QUALITY_DOCS = [(100 + i, generate_text(i, 30 + i % 200)) for i in range(420)]
LOW_QUALITY_DOCS = [(1000 + i, generate_corrupted_text(i)) for i in range(180)]


def make_trusted_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def examples(spark, prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    x = np.column_stack(
        [np.ones(4000), rng.normal(4 * is_positive - 2, 1), rng.normal(size=4000)]
    )
    is_labeled = is_positive & (rng.random(4000) < 0.4)
    rows = list(zip(x.tolist(), is_labeled.tolist()))
    training_df = spark.createDataFrame(
        rows, "features array<double>, is_positive boolean"
    )
    return training_df.coalesce(2).cache(), x, is_labeled


@pytest.mark.parametrize("assumed_prior", [0.3, 0.6])
def test_training_minimises_non_negative_pu_risk(spark, assumed_prior):
    training_df, x, is_labeled = examples(spark, 0.4)

    def compute_risk(w):
        positive_loss = np.logaddexp(0, -x @ w)
        negative_loss = np.logaddexp(0, x @ w)
        negative_risk = (
            negative_loss.mean() - assumed_prior * negative_loss[is_labeled].mean()
        )
        l2_penalty = w[1:] @ w[1:] / is_labeled.sum() / 2
        return (
            assumed_prior * positive_loss[is_labeled].mean()
            + max(0, negative_risk)
            + l2_penalty
        )

    weights = minimise_risk(training_df, assumed_prior, np.zeros(3))
    perturbed_weights = weights + np.random.default_rng(1).normal(0, 0.1, (500, 3))
    assert compute_risk(weights) < min(map(compute_risk, perturbed_weights)) + 1e-3
    assert estimate_prior(training_df, weights) == pytest.approx(0.4, abs=0.04)


def test_filter_keeps_only_high_quality_documents(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    )
    trusted_df = make_trusted_ids_df(spark, [None, 100, *range(100, 520, 3)])
    assert corpora.assert_columns_preserved(
        filter_by_quality(docs, trusted_df), docs
    ) == sort_rows(HIGH_QUALITY_DOCS)
    assert fit_quality_model(docs, trusted_df).prior == pytest.approx(0.7, abs=0.05)


def test_edge_case_scores_depend_only_on_text(spark):
    rows = (
        EDGE_CASE_ROWS
        + HIGH_QUALITY_DOCS[:60]
        + LOW_QUALITY_DOCS[:20]
        + [(5000, HIGH_QUALITY_DOCS[0][1], "elsewhere")]
    )
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_rows(
        score_quality(docs, make_trusted_ids_df(spark, range(100, 130)))
    )
    assert sort_rows((i,) for i, _ in actual) == sort_rows(row[:1] for row in rows)
    scores = dict(actual)
    assert all(0 <= score <= 1 for _, score in actual)
    assert scores[1] == scores[2] == scores[3] == 0 and scores[5000] == scores[100]


def test_rejects_corruption_types_unseen_in_training(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir)
    model = fit_quality_model(docs, queries.read_trusted_documents(spark, sample_dir))
    # Deliberately corrupted test inputs. The last one is invalid UTF-8.
    unseen_texts = [
        b"$$$",
        b"x" * 5000,
        "\ufffd".encode() * 300,
        b"\x01\x02 " * 90,
        b"\xff" * 300,
    ]
    texts_df = spark.createDataFrame([(text,) for text in unseen_texts], "text binary")
    scores = collect_sorted_rows(
        texts_df.select(model.score(F.col("text").cast("string")).alias("score"))
    )
    assert max(scores) < (0.5,)


def test_keeps_all_documents_when_none_are_trusted(spark):
    docs = documents(spark, LOW_QUALITY_DOCS[:5])
    empty_trusted_df = make_trusted_ids_df(spark, [])
    assert (
        collect_sorted_rows(score_quality(docs, empty_trusted_df), "score")
        == [(0.5,)] * 5
    )
    assert filter_by_quality(docs, empty_trusted_df).count() == 5
    assert score_quality(docs.limit(0), make_trusted_ids_df(spark, [1])).isEmpty()


def test_null_or_blank_trusted_documents_yield_neutral_scores(spark):
    docs = documents(spark, [(1, None), (2, " "), HIGH_QUALITY_DOCS[0]])
    assert (
        collect_sorted_rows(
            score_quality(docs, make_trusted_ids_df(spark, [1, 2])), "score"
        )
        == [(0.5,)] * 3
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(corpora.read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall
    training_ids = {
        row.doc_id
        for row in queries.read_trusted_documents(spark, sample_dir).collect()
    }
    assert not training_ids & {row.doc_id for row in scores if row.held_out}
