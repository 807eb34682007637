"""Tests that per-source targets follow the mixing weights and systematic sampling meets them."""

import math
from collections import Counter, defaultdict

import pytest

from heatline.llm import queries
from heatline.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

CYCLIC_WEIGHTS = cyclic_weights([1, 2, 3])
SKEWED_ROWS = [
    (i, generate_text(i, 5 + i % 40), "hot" if i % 10 else f"s{i % 70}")
    for i in range(900)
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpora.split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped_targets | targets
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_valid_plan(plan, rows):
    sizes, targets = expected_targets(rows)
    expected_rows = [
        (i, source, len(corpora.split_on_whitespace(text))) for i, text, source in rows
    ]
    assert sort_rows((row.doc_id, row.source, row.size) for row in plan) == sort_rows(
        expected_rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source] if sizes[source] else 0
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_plan_caps_upsampling_of_small_sources_and_is_deterministic(spark, settings):
    plan = plan_mix(documents(spark, SKEWED_ROWS), CYCLIC_WEIGHTS).collect()
    assert_valid_plan(plan, SKEWED_ROWS)
    assert {row.copies for row in plan if row.source != "hot"} == {3}
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(
        plan_mix(documents(spark, SKEWED_ROWS[::-1]), CYCLIC_WEIGHTS)
    ) == sort_rows(plan)
    assert collect_sorted_rows(
        plan_mix(documents(spark, SKEWED_ROWS), CYCLIC_WEIGHTS, seed=1)
    ) != sort_rows(plan)


def test_edge_case_rows_are_emitted_as_planned(spark):
    rows = EDGE_CASE_ROWS + [(50, generate_text(50, 20), "a")] * 200
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs, CYCLIC_WEIGHTS).collect()
    assert_valid_plan(plan, rows)
    mixed_rows = corpora.assert_columns_preserved(
        mix_sources(docs, CYCLIC_WEIGHTS), docs
    )
    output_counts = Counter(
        (doc_id, len(corpora.split_on_whitespace(text))) for doc_id, text in mixed_rows
    )
    assert output_counts == Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert plan_mix(docs.limit(0), CYCLIC_WEIGHTS).isEmpty()


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(i, "two words", ["a", "b", None][i % 3]) for i in range(60)]
    mixed_df = mix_sources(
        documents(spark, rows), named_weights({"a": 2, None: 1}), share=0.5
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        (None, 10),
        ("a", 20),
    ]


def test_query_meets_source_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_valid_plan(
        plan,
        corpora.read_table_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
    assert all(row.taken == row.size * row.copies for row in plan)
