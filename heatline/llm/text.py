"""Column expressions for document keys and word-level text processing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Matches words delimited by ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-alphanumeric ASCII characters, and a pattern for the words they delimit. They are listed
# individually because Java's regex engine checks a list in one lookup, but ranges sequentially.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
PLAIN_WORD_PATTERN = (
    "[^" + "".join(rf"\x{ord(separator):02X}" for separator in _SEPARATORS) + "]+"
)


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    # Keep the field nullable: otherwise, joining to a stored key adds a cast and another shuffle.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct(document_id(), text_hash.alias("text_hash"), *extra_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(docs: DataFrame, key: Column, key_col: str) -> DataFrame:
    """Add a `document_key` as column ``key_col`` and deterministically keep one row per key.

    Spark also applies the limit before the shuffle, so heavily duplicated rows do not cause skew.
    """
    rank_col = unique_column_name(docs, f"{key_col}_rank")
    non_text_fields = F.struct("*").dropFields("text")
    keyed = docs.withColumns(
        {key_col: key, rank_col: F.xxhash64(F.to_json(non_text_fields))}
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.where(F.col(rank_col) == 1).drop(rank_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A column referenced in an array function's lambda would otherwise be evaluated per element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def extract_normalized_words(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII, lowercasing only ASCII letters."""
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def find_indexes(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of the elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``first_word`` to ``last_word`` spans and sort the result.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end
    by more than one.
    """

    def merge(starts: Column, ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) > F.get(ends, i - 1) + 1, F.lit(True))

        merged_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        merged_ends = F.filter(ends, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(
                start.alias("first_word"), end.alias("last_word")
            ),
        )

    starts = F.sort_array(spans.first_word)
    ends = F.sort_array(spans.last_word)
    return let(starts, lambda starts: let(ends, lambda ends: merge(starts, ends)))


def remove_spans(docs: DataFrame, spans: DataFrame, word_pattern: str) -> DataFrame:
    """Remove the words in the given spans, and their trailing separators, from ``docs``.

    ``spans`` must have at most one row per `document_key`, holding that ``key`` and the output of
    `merge_spans`.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    separator_pattern = word_pattern.replace("[^", "[", 1).removesuffix("+") + "*"

    def join_remaining_words(words: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(spans_col, lambda span: span.last_word + 1)
        )
        ends = F.concat(F.col(spans_col).first_word, F.array(F.size(words)))
        retained_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(retained_slices), "")

    prefix = F.regexp_extract("text", f"^{separator_pattern}", 0)
    cleaned_text = F.concat(
        prefix,
        let(
            find_all(F.col("text"), word_pattern + separator_pattern),
            join_remaining_words,
        ),
    )
    doc_spans = spans.select(
        F.col("key").alias(key_col), F.col("spans").alias(spans_col)
    )
    joined = docs.join(
        doc_spans.hint("rebalance"), document_key() == F.col(key_col), "left"
    )
    text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(cleaned_text)
    return joined.withColumn("text", text).drop(key_col, spans_col)
