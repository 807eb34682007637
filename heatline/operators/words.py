"""Word counts: total, running, windowed and top-k."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.functions.clock import arrival_ms
from heatline.functions.text import words_of_line, words_of_text
from heatline.operators.routing import merger
from heatline.operators.sequences import Sequences, running_count
from heatline.operators.windows import TimeWindows


def count_words(lines: DataFrame) -> DataFrame:
    """Count occurrences ``n`` of each ``word`` in the ``line`` column of a table or stream."""
    return _explode_words(lines).groupBy("word").agg(F.count("*").alias("n"))


def count_words_per_window(lines: DataFrame, windows: TimeWindows) -> DataFrame:
    """Count occurrences ``n`` of each ``word`` per arrival-time window."""
    counts = windows.aggregate(
        _explode_words(lines), ["word"], arrival_ms(), n=F.count("*")
    )
    return counts.select("start_ms", "word", "n")


def compute_running_word_counts(lines: DataFrame) -> DataFrame:
    """Return every word occurrence with that word's running count ``n`` in arrival order."""
    exploded = lines.select(
        "seq", F.posexplode(words_of_line(F.col("line"))).alias("place", "word")
    )
    occurrences = exploded.selectExpr("seq", "place + 1 AS word_index", "word")
    sequences = Sequences.of(occurrences, ["word"], ["seq", "word_index"])
    return sequences.running(n=running_count()).rows.select(
        "seq", "word_index", "word", "n"
    )


def get_top_words(documents: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words in ``text``, with their document frequencies.

    Each document's distinct words are prepended to its full word array. A single aggregation then
    yields both term and document frequency, without shuffling (word, document) pairs.
    """
    words = documents.select(words_of_text(F.col("text")).alias("words"))
    with_distinct = words.withColumn("once", F.array_distinct("words"))
    concatenated = with_distinct.selectExpr(
        "size(once) AS n_once", "concat(once, words) AS listed"
    )
    exploded = concatenated.selectExpr(
        "n_once", "posexplode_outer(listed) AS (entry, word)"
    )
    counts = (
        exploded.where("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.expr("count_if(entry >= n_once) AS n"),
            F.expr("count_if(entry < n_once) AS n_documents"),
        )
    )
    sort_order = [F.desc("n"), F.asc("word")]
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        counts.orderBy(*sort_order)
        .limit(limit)
        .select(rank, "word", "n", "n_documents")
    )


def build_word_sketch(
    lines: DataFrame, min_support: float, previous: DataFrame | None = None
) -> DataFrame:
    """Return one row with the total word count ``n_all`` and a ``sketch`` of the frequent words.

    The fixed-size sketch tracks enough words to keep the frequency error below ``min_support / 8``.
    A ``previous`` result is merged in if given. The result is empty until a word has been seen.
    """
    max_items = math.ceil(32 / min_support)
    sketches = (
        _explode_words(lines)
        .select("word", merger())
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items}) AS sketch"),
            F.expr("count(*) AS n_all"),
        )
        .drop("merger")
    )
    return (
        (sketches if previous is None else sketches.unionByName(previous))
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.expr("sum(n_all) AS n_all"),
        )
        .select("sketch", "n_all")
    )


def estimate_frequent_words(sketch: DataFrame, min_support: float) -> DataFrame:
    """Estimate which words in a `build_word_sketch` result reach relative frequency ``min_support``.

    The cutoff is 75% of ``min_support``, which includes every word at or above ``min_support`` and
    excludes every word below half of it.
    """
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}) AS top"
    top_k = sketch.selectExpr("n_all", top_k_sql)
    estimates = top_k.selectExpr("n_all", "inline(top) AS (word, n_estimate)")
    return estimates.where(
        F.col("n_estimate") >= F.col("n_all") * (0.75 * min_support)
    ).drop("n_all")


def _explode_words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("word", F.explode(words_of_line(F.col("line"))))
