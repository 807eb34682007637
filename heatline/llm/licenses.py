"""Scan texts for license statements using only built-in Spark functions and no shuffle.

Texts are normalized with `extract_normalized_words`, so matching ignores case, punctuation and line
breaks. A single set intersection prefilters the rules by keyword, and only the remaining rules have
their regular expressions evaluated. Most texts contain no keyword and skip rule matching entirely.

Overlapping detections are resolved in two passes. The first suppresses detections contained in
another, so "CC BY-NC 4.0" is not also labeled "CC BY". The second compares the remaining detections
and suppresses any that overlap one of higher priority.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.license_rules import RULES, Rule
from heatline.llm.text import (
    document_id,
    let,
    find_indexes,
    extract_normalized_words,
    sanitized_text,
)

_RULE_SCHEMA = (
    "priority: int, label: string, keyword: string, pattern: string, confidence: double"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for every row.

    Each detection has zero-based ``first_word`` and ``last_word`` indexes, its rule's ``priority``
    (the index in ``rules``; lower takes precedence, including on identical spans), ``label`` and
    ``confidence``, and a ``suppressed`` flag. ``labels`` holds the sorted, distinct labels of the
    unsuppressed detections, and ``score`` is their highest confidence, or 0 if there are none.

    A null or empty text has no words and no detections. Duplicate rows and rows with a null id are
    preserved. Empty input produces empty output. Texts are never truncated, and other columns are
    ignored regardless of their names.
    """
    rule_records = [
        rule._asdict() | {"priority": priority, "pattern": f" ({rule.pattern})(?= )"}
        for priority, rule in enumerate(rules)
    ]
    all_rules = F.from_json(
        F.lit(json.dumps(rule_records)), f"array<struct<{_RULE_SCHEMA}>>"
    )
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def scan_words(words: Column) -> Column:
        def detect_licenses(matched_keywords: Column) -> Column:
            candidate_rules = F.filter(
                all_rules, lambda rule: F.array_contains(matched_keywords, rule.keyword)
            )
            padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
            resolved = let(
                let(padded_text, lambda text: _match_rules(text, candidate_rules)),
                _resolve_overlaps,
            )
            return F.when(F.size(matched_keywords) > 0, resolved).otherwise(F.array())

        detections = let(F.array_intersect(words, keywords), detect_licenses)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    scanned = docs.select(
        document_id(),
        F.inline(F.array(let(extract_normalized_words(sanitized_text()), scan_words))),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return scanned.select(
        "*",
        F.sort_array(F.array_distinct(unsuppressed.label)).alias("labels"),
        F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)).alias("score"),
    )


def _match_rules(padded_text: Column, rules: Column) -> Column:
    """Return all rule matches in normalized, space-padded text, sorted by first word index."""

    def find_matches(rule: Column) -> Column:
        def extract_spans(marked_words: Column) -> Column:
            return F.zip_with(
                find_indexes(marked_words, lambda word: word.startswith("<")),
                find_indexes(marked_words, lambda word: word.endswith(">")),
                lambda first, last: F.struct(
                    first.alias("first_word"),
                    last.alias("last_word"),
                    *(
                        rule[name].alias(name)
                        for name in ("priority", "label", "confidence")
                    ),
                ),
            )

        # Normalized words never contain angle brackets, so these can safely delimit each match.
        marked_text = F.regexp_replace(padded_text, rule.pattern, F.lit(" <$1>"))
        return let(F.split(F.trim(marked_text), " "), extract_spans)

    matching_rules = F.filter(
        rules, lambda rule: F.regexp_like(padded_text, rule.pattern)
    )
    return F.sort_array(F.flatten(F.transform(matching_rules, find_matches)))


def _resolve_overlaps(detections: Column) -> Column:
    """Resolve overlaps among sorted detections by setting a ``suppressed`` flag on each.

    A rule starts at most one match per word. Overlapping detections are therefore within
    (matched rules) x (longest span) array positions of each other, and only that window is checked.
    """
    max_span_length = F.array_max(
        F.transform(detections, lambda d: d.last_word - d.first_word + 1)
    )
    window_radius = F.size(F.array_distinct(detections.priority)) * max_span_length

    def contains(other: Column, current: Column) -> Column:
        covers_span = (other.first_word <= current.first_word) & (
            other.last_word >= current.last_word
        )
        is_longer = (
            other.last_word - other.first_word > current.last_word - current.first_word
        )
        return covers_span & (is_longer | (other.priority < current.priority))

    def overlaps_with_higher_priority(other: Column, current: Column) -> Column:
        overlaps = (other.first_word <= current.last_word) & (
            other.last_word >= current.first_word
        )
        return overlaps & ~other.suppressed & (other.priority < current.priority)

    def resolve(radius: Column) -> Column:
        def suppress_if(
            predicate: Callable[[Column, Column], Column],
        ) -> Callable[[Column], Column]:
            def flag_detection(items: Column, current: Column, index: Column) -> Column:
                neighbors = F.slice(
                    items, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
                )
                is_suppressed = current.suppressed | F.exists(
                    neighbors, lambda other: predicate(other, current)
                )
                return current.withField("suppressed", is_suppressed)

            return lambda items: F.transform(
                items, lambda current, index: flag_detection(items, current, index)
            )

        initialized = F.transform(
            detections, lambda d: d.withField("suppressed", F.lit(False))
        )
        return let(
            let(initialized, suppress_if(contains)),
            suppress_if(overlaps_with_higher_priority),
        )

    return let(window_radius, resolve)
