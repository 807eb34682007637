"""Tests that license notices get the most specific label and other text stays unlabeled."""

import re

import pytest

from heatline.llm import queries
from heatline.llm.license_rules import RULES, Rule
from heatline.llm.licenses import scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 3.0, photo CC-BY": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nd/2.0/": ["cc-by-nd"],
    "Licensed under the Apache License,\n * Version 2.0 (the License)": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU General Public License as published by the Free Software Foundation; either version "
    "2 of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["agpl-3.0-or-later"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Released under the MIT License. All rights reserved.": ["mit", "proprietary"],
    "Tous droits réservés": ["proprietary"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Ein Haus mit Garten. The Apache helicopter; a driving license; submit licenses; acc by": [],
}
LICENSE_IDS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def detect_by_brute_force(text, rules=RULES):
    """Return (first, last, priority, suppressed) by running every rule and comparing all matches."""
    normalized = f" {' '.join(corpora.split_normalized_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, m.start()),
            normalized.count(" ", 0, m.end()) - 1,
            priority,
        )
        for priority, rule in enumerate(rules)
        for m in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    outermost = [
        (start, end, priority)
        for start, end, priority in matches
        if not any(
            s <= start and e >= end and (e - s > end - start or p < priority)
            for s, e, p in matches
        )
    ]
    unsuppressed = [
        (s1, e1, p1)
        for s1, e1, p1 in outermost
        if not any(s2 <= e1 and e2 >= s1 and p2 < p1 for s2, e2, p2 in outermost)
    ]
    return sorted((*detection, detection not in unsuppressed) for detection in matches)


def detections(row):
    return [
        (d.first_word, d.last_word, d.priority, d.suppressed) for d in row.detections
    ]


def generate_minimal_match(pattern):
    """Build text matching the pattern by taking first alternatives and omitting optional parts."""
    while "(" in pattern:
        pattern = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda m: "" if m[2] else m[1].split("|")[0],
            pattern,
        )
    pattern = re.sub(r"\[[^\]]*(.)\]", r"\1", pattern.split("|")[0]).replace(
        r"\S+", "any"
    )
    return re.sub(r".\?", "", pattern)


def test_notices_get_expected_labels(spark):
    rows = [
        (i, f"{generate_text(i, 30)}\n{notice}\n{generate_text(-i, 9)}")
        for i, notice in enumerate(NOTICES)
    ]
    actual = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.labels for row in actual] == list(NOTICES.values())
    assert [0 < row.score <= 1 for row in actual] == [
        bool(labels) for labels in NOTICES.values()
    ]


def test_keyword_prefilter_does_not_skip_matching_rules(spark):
    texts = [generate_minimal_match(rule.pattern) for rule in RULES]
    rows = list(enumerate([*texts, " ".join(texts), " ".join(NOTICES)]))
    actual = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [detections(row) for row in actual] == [
        detect_by_brute_force(text) for _, text in rows
    ]
    assert len(RULES) > 250
    assert [
        rule for rule, row in zip(RULES, actual) if rule.label not in row.labels
    ] == []


def test_containment_takes_precedence_over_priority(spark):
    patterns = {
        "inner": "b",
        "left": "a b c",
        "twin": "a b c",
        "right": "c d",
        "apart": "e",
    }
    rules = [
        Rule(label, pattern[0], pattern, 0.5) for label, pattern in patterns.items()
    ]
    assert scan_licenses(
        documents(spark, [(1, "a b c d e")]), rules
    ).first().labels == [
        "apart",
        "left",
    ]


def test_handles_edge_cases_and_text_with_many_notices(spark):
    rows = [*EDGE_CASE_ROWS, (99, "CC BY-NC " * 30_000)]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    expected = [
        (i, len(corpora.split_normalized_words(t)), ["cc-by-nc"] * (i == 99))
        for i, t, *_ in rows
    ]
    assert collect_sorted_rows(
        scan_licenses(docs), "doc_id", "n_words", "labels"
    ) == sort_rows(expected)
    assert scan_licenses(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("stored", [True, False])
def test_query_counts_literal_license_names_without_python_workers_or_shuffle(
    spark, sample_dir, tmp_path, stored
):
    data_dir = sample_dir if stored else str(tmp_path)
    if not stored:
        texts = [*NOTICES, " ".join(NOTICES), "cc by cc by_MIT\nlicense", None]
        documents(spark, list(enumerate(texts))).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    result_df = queries.license_labels(spark, data_dir)
    assert "Exchange" not in corpora.get_physical_plan(
        result_df
    ) and not corpora.uses_python_workers(result_df)
    texts = dict(corpora.read_table_rows(data_dir, "documents", "doc_id", "text"))
    for row in result_df.collect():
        words = corpora.split_normalized_words(texts.pop(row.doc_id))
        matches = {
            start: LICENSE_IDS_BY_NAME[phrase]
            for start in range(len(words))
            for n in (2, 4)
            if (phrase := " ".join(words[start : start + n])) in LICENSE_IDS_BY_NAME
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
    assert not texts
