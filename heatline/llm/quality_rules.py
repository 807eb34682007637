"""Heuristic document quality rules, implemented with built-in Spark functions only.

The texts are scanned once, without a shuffle. The resulting quality report holds each document's
metrics and one failure bit per rule, and is a tiny fraction of the corpus. Policies and ablations
are bitwise operations on the report, so evaluating another policy never rescans the texts.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.text import (
    WHITESPACE_WORD_PATTERN,
    count_matches,
    document_id,
    find_all,
    let,
    sanitized_text,
)

REPEAT_WINDOW = 8

# Signs of a decoding error: control characters and the Unicode replacement character.
_INVALID_CHARACTERS = "".join(
    rf"\u{code:04X}" for code in [*range(9), *range(14, 32), 0xFFFD]
)

# English insults. Multiple occurrences flag a text as abusive.
INSULTS = (
    "disgusting",
    "dumb",
    "hateful",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)
_INSULT_PATTERN = rf"(?i)(?<!\p{{L}})(?:{'|'.join(INSULTS)})s?(?!\p{{L}})"

# Failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "2 * word_chars < 5 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "stuttering": "4 * n_stutters > n_words",
    "tiny_vocabulary": "n_distinct_words < sqrt(n_words)",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "10 * n_letters < 7 * word_chars",
    "unfinished_lines": "5 * n_finished_lines < n_lines",
    "bullet_list": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_off": "10 * n_ellipsis_lines > 3 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abusive": "n_insults >= 2",
}


@dataclass(frozen=True)
class Policy:
    """Drops documents that fail any ``fatal`` rule or more than ``tolerated`` ``warnings``."""

    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these ``failure_bits`` passes the policy."""
        n_warnings = F.bit_count(failure_bits.bitwiseAND(rule_mask(self.warnings)))
        is_fatal = failure_bits.bitwiseAND(rule_mask(self.fatal)) != 0
        return ~is_fatal & (n_warnings <= self.tolerated)


_BASIC_RULES = ("too_short", "repeated_passages")
_NOISE_RULES = (
    "symbol_heavy",
    "shouting",
    "stuttering",
    "tiny_vocabulary",
    "broken_encoding",
)
_WARNING_RULES = (
    "odd_word_length",
    "repeated_lines",
    "few_letters",
    "unfinished_lines",
    "bullet_list",
    "trailing_off",
)

# Published versions are immutable, so that a corpus can be rebuilt from its quality report.
POLICIES = {
    1: Policy(_BASIC_RULES),
    2: Policy(_BASIC_RULES + _NOISE_RULES, _WARNING_RULES),
    3: Policy((*_BASIC_RULES, *_NOISE_RULES, "abusive"), _WARNING_RULES),
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


def failed_rules(failure_bits: Column) -> Column:
    """Return the names of the rules whose failure bits are set."""
    return F.filter(
        F.lit(list(RULES)), lambda _, bit: F.bit_get(failure_bits, bit) == 1
    )


def build_quality_report(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics used by `RULES`, and ``failure_bits`` for every row.

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_repeat_words``
    counts the words covered by an n-gram of `REPEAT_WINDOW` words that repeats within the text.

    A null or empty text has 0 for every metric and fails ``too_short``. Duplicate rows and rows
    with a null id are preserved, and empty input gives empty output. Texts are never truncated,
    and other columns are ignored regardless of their names.
    """
    text = sanitized_text()
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    metrics = let(
        find_all(text, WHITESPACE_WORD_PATTERN),
        lambda words: let(lines, lambda lines: _compute_metrics(text, words, lines)),
    )
    # Expand the struct with a generator so that downstream filters do not recompute the metrics.
    report = docs.select(document_id(), F.inline(F.array(metrics)))
    bits = [
        F.expr(predicate).cast("long") * rule_mask([name])
        for name, predicate in RULES.items()
    ]
    return report.withColumn("failure_bits", reduce(operator.add, bits))


def apply_policy(report: DataFrame, version: int) -> DataFrame:
    """Add ``policy_version`` and the policy's ``kept`` flag to a quality report."""
    is_kept = POLICIES[version].keeps(F.col("failure_bits"))
    return report.withColumns({"policy_version": F.lit(version), "kept": is_kept})


def ablate_rules(report: DataFrame, version: int) -> DataFrame:
    """For each ``rule``, count its failures and the documents and words dropped only because of it.

    The report is first aggregated to one row per combination of failures. Empty input gives empty
    output.
    """
    policy = POLICIES[version]
    bits = F.col("failure_bits")
    patterns = report.groupBy(bits).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    per_rule = patterns.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    )
    is_recovered = ~policy.keeps(bits) & policy.keeps(
        F.expr("failure_bits & ~shiftleft(1L, bit)")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return per_rule.groupBy("rule").agg(
        sum_if("n", F.bit_get(bits, F.col("bit")) == 1).alias("n_failed"),
        sum_if("n", is_recovered).alias("n_rescued"),
        sum_if("words", is_recovered).alias("words_rescued"),
    )


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_lines_matching(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        suffixes = F.transform(
            lines, lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3))
        )
        return F.size(F.filter(suffixes, lambda suffix: suffix.rlike(pattern + "$")))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_letters": F.length(F.regexp_replace(text, r"\P{IsAlphabetic}+", "")),
        "n_broken_chars": count_matches(text, f"[{_INVALID_CHARACTERS}]"),
        "n_insults": count_matches(text, _INSULT_PATTERN),
        "n_lines": F.size(lines),
        "n_finished_lines": count_lines_ending_with(r"""[.!?"'”»。]"""),
        "n_bullet_lines": count_lines_matching(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated n-grams, sorting by 64-bit hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram.hash == prev_ngram.hash) | (ngram.hash == next_ngram.hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        n_covered = let(
            let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(has_duplicates, n_covered).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)
