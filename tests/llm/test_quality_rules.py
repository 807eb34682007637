"""Tests that quality report metrics, policies and ablations match a pure Python reference."""

import random
import re
from collections import Counter

import numpy as np

from heatline.llm import queries
from heatline.llm.quality_rules import (
    POLICIES,
    RULES,
    ablate_rules,
    apply_policy,
    build_quality_report,
    failed_rules,
)
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic, deliberately corrupted texts, keyed by the rule each one violates.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(1, 60)} {generate_text(1, 20)}",
    "symbol_heavy": generate_text(1, 60).replace(" ", " | "),
    "odd_word_length": " ".join(generate_text(1, 60)),
    "shouting": generate_text(1, 60).upper(),
    "stuttering": re.sub(r"\S+", r"\g<0> \g<0>", generate_text(1, 60)),
    "tiny_vocabulary": " ".join(random.Random(0).choices(["yes", "not", "may"], k=40)),
    "repeated_lines": "\n".join(f"{generate_text(i, 9)}\nRead more." for i in range(9)),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "unfinished_lines": generate_text(1, 60).replace(". ", "\n").rstrip("."),
    "bullet_list": "\n".join(f" • {generate_text(i, 9)}" for i in range(9)),
    "trailing_off": generate_text(1, 60).replace(". ", "...\n"),
    "broken_encoding": generate_text(1, 60).replace("a", "\ufffd"),
    "abusive": f"{generate_text(1, 30)} worthless idiot {generate_text(2, 30)}.",
}


def compute_base_metrics(doc_id, text, *_):
    words = corpora.split_on_whitespace(text, lower=False)
    lines = [
        line for line in (text or "").split("\n") if corpora.split_on_whitespace(line)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a ", "b ", "A\n", "\n", " \r\n", "#", "😀"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    rows += [(400 + n, "la " * n) for n in (7, 8, 9, 50_000)]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        build_quality_report(docs), *BASE_METRIC_COLUMNS
    ) == sort_rows(compute_base_metrics(*row) for row in rows)
    assert ablate_rules(build_quality_report(docs.limit(0)), 2).isEmpty()


def test_each_rule_flags_its_failing_text_and_passes_clean_prose(spark):
    assert list(FAILING_TEXT_BY_RULE) == list(RULES)
    texts = [*FAILING_TEXT_BY_RULE.values(), generate_text(1, 300) + "."]
    report_df = build_quality_report(documents(spark, list(enumerate(texts))))
    *failing_rows, (_, prose_failures) = collect_sorted_rows(
        report_df.select("doc_id", failed_rules(report_df.failure_bits))
    )
    assert (
        [name for name, (_, failed) in zip(RULES, failing_rows) if name not in failed]
        == prose_failures
        == []
    )


def test_insult_count_matches_whole_words_ignoring_case_and_punctuation(spark):
    # Synthetic test inputs.
    texts = [
        "Stupid, STUPID (idiots)!",
        "A dumbbell, closer to the oxymoron: étrash scumé.",
    ]
    report_df = build_quality_report(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(report_df, "doc_id", "n_insults") == [(0, 3), (1, 0)]


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    rng = random.Random(0)
    failures = [{name for name in RULES if rng.random() < 0.12} for _ in range(500)]
    bitmasks = [
        sum(1 << i for i, name in enumerate(RULES) if name in failed)
        for failed in failures
    ]
    report_df = spark.createDataFrame(
        list(enumerate(bitmasks)), "n_words long, failure_bits long"
    )
    for version, policy in POLICIES.items():

        def passes_policy(failed, policy=policy):
            return (
                not failed & {*policy.fatal} and len(failed & {*policy.warnings}) <= 1
            )

        decisions = collect_sorted_rows(
            apply_policy(report_df, version), "n_words", "kept"
        )
        assert decisions == list(enumerate(map(passes_policy, failures)))
        for rule, n_failed, n_recovered, n_recovered_words in ablate_rules(
            report_df, version
        ).collect():
            recovered = [
                i
                for i, f in enumerate(failures)
                if passes_policy(f - {rule}) and not passes_policy(f)
            ]
            assert n_failed == sum(rule in failed for failed in failures)
            assert (n_recovered, n_recovered_words) == (len(recovered), sum(recovered))


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    report_df = build_quality_report(queries.read_corpus_table(spark, sample_dir))
    assert "Exchange" not in corpora.get_physical_plan(
        report_df
    ) and not corpora.uses_python_workers(report_df)
    rows = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    labels = dict(corpora.read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    decisions = queries.rule_verdicts(spark, sample_dir).collect()
    assert sort_rows(row[:6] for row in decisions) == sort_rows(
        compute_base_metrics(*r) for r in rows
    )
    for row in decisions:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [
        row for row in decisions if not row.base_failed and row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99
