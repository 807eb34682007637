"""Word counts over text files and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatline.functions.clock import MINUTE_MS
from heatline.operators.windows import TimeWindows
from heatline.operators.words import (
    count_words,
    count_words_per_window,
    estimate_frequent_words,
    build_word_sketch,
)
from heatline.sinks.tables import BatchLog, SnapshotTable, publish_table
from heatline.sources.tables import LINES_SCHEMA, read_parquet_stream
from heatline.sources.text_files import read_text_files, read_text_stream
from heatline.streaming.intake import with_seq_ordering
from heatline.streaming.outputs import UpdateOutput
from heatline.streaming.per_sensor import with_word_total_state
from heatline.streaming.runner import run_streams


def count_words_in_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in a directory of UTF-8 text files and write the totals as a table."""
    return publish_table(count_words(read_text_files(spark, source)), output)


def track_word_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    text_files: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Maintain running word counts for a line stream and publish the updates after each batch.

    With ``text_files``, the source directory is read as plain text instead of Parquet.
    """
    if text_files:
        lines = read_text_stream(spark, source, in_any_order=True)
    else:
        lines = read_parquet_stream(spark, source, LINES_SCHEMA, in_any_order=True)
    totals_table = UpdateOutput(count_words(lines), f"{output}/totals", ["word"])
    run_streams(spark, checkpoint, every, totals=totals_table.writer())
    return totals_table.read()


def track_word_occurrences(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Append a word's running count each time it occurs in a line stream."""
    updates_log = BatchLog(
        spark, f"{output}/updates", "seq long, word_index int, word string, n long"
    )
    handler = with_word_total_state(
        spark, f"{checkpoint}/word_totals", updates_log.append
    )
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    writer = lines.writeStream.foreachBatch(
        with_seq_ordering(handler, output, checkpoint)
    )
    run_streams(spark, checkpoint, every, updates=writer)
    return updates_log.read()


def track_words_per_window(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = MINUTE_MS,
    lateness_ms: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the words in a line stream per arrival-time window."""
    windows = TimeWindows(window_ms, lateness_ms=lateness_ms)
    window_counts = count_words_per_window(
        read_parquet_stream(spark, source, LINES_SCHEMA), windows
    )
    counts_table = UpdateOutput(window_counts, f"{output}/counts", ["start_ms", "word"])
    run_streams(spark, checkpoint, every, counts=counts_table.writer())
    return counts_table.read()


def track_frequent_words(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    share: float = 0.002,
    every: str | None = None,
) -> DataFrame:
    """Estimate the frequent words in a line stream, using a fixed-size sketch as the only state."""
    lines = read_parquet_stream(spark, source, LINES_SCHEMA, in_any_order=True)
    sketch_table = SnapshotTable(
        spark, f"{checkpoint}/sketch", build_word_sketch(lines, share).schema
    )
    estimates_table = SnapshotTable(
        spark, f"{output}/estimates", "word string, n_estimate bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sketch_table.write(
            build_word_sketch(batch_df, share, sketch_table.read(before=batch_id)),
            batch_id,
        )
        estimates_table.write(
            estimate_frequent_words(sketch_table.read(before=batch_id + 1), share),
            batch_id,
        )

    run_streams(
        spark,
        checkpoint,
        every,
        estimates=lines.writeStream.foreachBatch(process_batch),
    )
    return estimates_table.read()
