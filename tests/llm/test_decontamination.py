"""Tests that decontamination detects benchmark text at any position and preserves other text."""

import pytest

from heatline.llm import queries
from heatline.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

QUESTION = generate_text(500, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper().replace("É", "é")),
    (10, "Short item here"),
    (11, "ÉCOLE"),
    (12, "?!"),
    (13, None),
    (None, "an item without any id"),
]
CONTAMINATED_DOCS = [
    (100, f"{generate_text(1, 30)} {QUESTION} {generate_text(2, 30)}"),
    (101, QUESTION.replace(" ", ",\n")),
    (102, " ".join(QUESTION.split()[3:13])),
    (103, "a SHORT-item, here; short item here and short item"),
    (104, "An item without any id."),
    *[
        (200 + n, f"{generate_text(n, n)} {QUESTION} short item here")
        for n in range(240, 260)
    ],
    (None, f"{generate_text(3, 40_000)} short item here"),
    (100, f"{generate_text(1, 30)} {QUESTION} {generate_text(2, 30)}"),
]
NEAR_MISSES = [(300, " ".join(QUESTION.split()[:9])), (301, "école short items here")]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_row(doc_id, text, *_):
    words = corpora.split_normalized_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = corpora.split_normalized_words(item_text)
        n = min(10, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    rows = EDGE_CASE_ROWS + CONTAMINATED_DOCS + NEAR_MISSES
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    report = find_contamination(docs, benchmark(spark), 10, broadcast_bytes).collect()
    actual = [
        (
            doc_id,
            n_words,
            [i for first, last in spans for i in range(first, last + 1)],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in report
    ]
    assert sort_rows(actual) == sort_rows(expected_row(*row) for row in rows)


def test_drops_contaminated_rows(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + CONTAMINATED_DOCS + NEAR_MISSES)
    )
    actual = corpora.assert_columns_preserved(
        drop_contaminated(docs, benchmark(spark)), docs
    )
    assert actual == sort_rows(
        row[:2] for row in EDGE_CASE_ROWS + NEAR_MISSES if row[0] != 5
    )


def test_removes_only_contaminated_spans(spark):
    rows = [
        (1, f" (Before:\n{QUESTION}) After, short item here! End"),
        (2, QUESTION),
        (3, None),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows + NEAR_MISSES))
    actual = corpora.assert_columns_preserved(
        remove_contaminated_spans(docs, benchmark(spark)), docs
    )
    assert actual == [(1, " (Before:\nAfter, End"), (2, ""), (3, None), *NEAR_MISSES]


def test_empty_tables(spark):
    docs = documents(spark, CONTAMINATED_DOCS[:1])
    assert collect_sorted_rows(find_contamination(docs, benchmark(spark, []))) == [
        (100, 85, [], [])
    ]
    assert find_contamination(docs.limit(0), benchmark(spark)).isEmpty()


def test_benchmark_overlap_matches_sql_without_python_workers(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert "BroadcastHashJoin" in corpora.get_physical_plan(
        result
    ) and not corpora.uses_python_workers(result)
    assert_same_table(
        result.toArrow(), run_sql(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    )
