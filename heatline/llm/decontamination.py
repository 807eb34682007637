"""Detect and remove benchmark contamination in a corpus using only built-in Spark functions.

Texts are tokenised with `extract_normalized_words`. A *window* is a word n-gram of a benchmark
item, or the whole item if it is shorter. All window hashes are broadcast and probed at every
position of every document, and each hash match is verified by comparing the words. Documents are
scanned map-side, so only the matches are shuffled. A benchmark too large to broadcast falls back
to a shuffle join.

The benchmark has ``item_id`` and ``text`` columns. An item with no words matches nothing. Items
that share an id are treated as one. An item with a null id contributes spans but is omitted from
``item_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm.text import (
    PLAIN_WORD_PATTERN,
    count_matches,
    remove_spans,
    document_key,
    let,
    merge_spans,
    extract_normalized_words,
    unique_column_name,
    sanitized_text,
)
from heatline.operators.keyed import join_aggregate
from heatline.scratch import materialize

BROADCAST_BYTES = 256 << 20

_SEGMENT_WORDS = 256
# Estimated broadcast overhead per row and per array element, excluding the text itself.
_ROW_BYTES, _ELEMENT_BYTES = 128, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` for every input row.

    ``spans`` are the zero-based ranges, ``first_word`` to ``last_word``, covered by matching
    windows. ``item_ids`` are the benchmark item ids of those windows, as sorted strings.

    Null or empty text has no words and no spans. Duplicate rows and rows with a null id are
    preserved. Empty input produces empty output, and an empty benchmark matches nothing. Text is
    never truncated, and other columns are ignored regardless of their names.
    """
    n_words = count_matches(sanitized_text(), PLAIN_WORD_PATTERN)
    word_counts = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    matches = _find_benchmark_matches(docs, benchmark, window, broadcast_bytes)
    return join_aggregate(word_counts, matches, ["key"], "left").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows not flagged by `find_contamination`, including null texts and duplicates.

    Other columns pass through regardless of their names.
    """
    join_key = unique_column_name(docs, "key")
    matches = _find_benchmark_matches(docs, benchmark, window, broadcast_bytes).select(
        F.col("key").alias(join_key)
    )
    # Materialize the matches so Spark knows their size in time to avoid shuffling the documents.
    return docs.join(
        materialize(matches, "contaminated"),
        document_key() == F.col(join_key),
        "left_anti",
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the spans reported by `find_contamination`, preserving all rows and all other text."""
    return remove_spans(
        docs,
        _find_benchmark_matches(docs, benchmark, window, broadcast_bytes),
        PLAIN_WORD_PATTERN,
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each `document_key` with a matching window."""
    windows = materialize(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    estimated_bytes, window_lengths = windows.selectExpr(
        f"""coalesce(sum({_ROW_BYTES} + {_ELEMENT_BYTES} * size(concat(item_words, item_ids))
                         + octet_length(concat_ws('', item_words, item_ids))), 0)""",
        "collect_set(size(item_words))",
    ).first()

    positions = _explode_word_positions(docs, window)
    if estimated_bytes <= broadcast_bytes:
        # Prefilter on each window's first word to avoid hashing positions that cannot match.
        first_words = windows.selectExpr(
            "item_words[0] AS word", "size(item_words) AS length"
        )
        probes = positions.join(F.broadcast(first_words.distinct()), "word")
        windows = F.broadcast(windows)
    else:
        probes = positions.withColumn("length", F.explode(F.lit(window_lengths)))
    probes = probes.selectExpr(
        "key", "offset + at AS first_word", "slice(words, at + 1, length) AS words"
    )
    candidates = probes.withColumn("hash", F.xxhash64("words")).join(windows, "hash")
    # Avoid a plain equality predicate here, because Spark would add it to the join key.
    verified = candidates.where("size(array_distinct(array(words, item_words))) = 1")

    span = F.expr("struct(first_word, first_word + size(words) - 1 AS last_word)")
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    per_key = verified.groupBy("key").agg(
        F.collect_set(span).alias("spans"), item_ids.alias("ids")
    )
    return per_key.select(
        "key",
        merge_spans(F.col("spans")).alias("spans"),
        F.col("ids").alias("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_words``, ``item_ids`` and ``hash`` for each distinct benchmark window."""

    def build_windows(words):
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(words, start, window))

    item_words = F.explode(
        let(extract_normalized_words(sanitized_text()), build_windows)
    ).alias("item_words")
    windows = benchmark.select(F.col("item_id").cast("string"), item_words).where(
        "size(item_words) > 0"
    )
    distinct_windows = windows.groupBy("item_words").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return distinct_windows.withColumn("hash", F.xxhash64("item_words"))


def _explode_word_positions(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per ``word``, at position ``offset + at``, with its segment's ``words``.

    Segments overlap by ``window - 1`` words and bound the row size regardless of document length.
    """

    def split_into_segments(words):
        def build_segment(offset):
            segment_words = F.slice(words, offset + 1, _SEGMENT_WORDS + window - 1)
            return F.struct(offset.alias("offset"), segment_words.alias("words"))

        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_SEGMENT_WORDS)), build_segment
        )

    keyed_docs = docs.select(document_key().alias("key"), "text")
    segments = keyed_docs.select(
        "key",
        F.inline(let(extract_normalized_words(sanitized_text()), split_into_segments)),
    )
    exploded_words = F.posexplode(F.slice("words", 1, _SEGMENT_WORDS)).alias(
        "at", "word"
    )
    return segments.select("*", exploded_words)
