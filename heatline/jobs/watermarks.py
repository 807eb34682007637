"""Event-time window jobs with different watermark policies and late-event handling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.defaults import WINDOW_MS
from heatline.operators.lateness import (
    BOUNDED,
    PERIODIC,
    PUNCTUATED,
    SOURCE,
    WatermarkPolicy,
    merge_totals,
    finalize_time_sums,
    flag_late_events,
    flag_late_per_sensor,
    build_time_sum_aggregates,
    window_totals,
)
from heatline.operators.windows import TimeWindows
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import FINAL_BATCH, BatchLog, SnapshotTable
from heatline.sources.lines import KEY_LINE, LETTER_LINE, LineFormat, parse_valid_lines
from heatline.sources.tables import (
    LINES_SCHEMA,
    READING_SCHEMA,
    read_parquet,
    read_parquet_stream,
    read_readings_stream,
)
from heatline.streaming.exact_windows import WINDOW_TOTALS_SCHEMA, ExactWindowSink
from heatline.streaming.intake import with_seq_ordering, with_line_parsing
from heatline.streaming.outputs import read_state_store, quarantine_invalid_lines
from heatline.streaming.per_sensor import with_sensor_state
from heatline.streaming.runner import run_streams

_PUBLISHED, _CORRECTED = 0, 1


def sum_keyed_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC.delay_ms,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Count and sum keyed events per window using Spark's periodic watermark.

    The watermark advances between micro-batches, so an event behind it may still be counted.
    All other events are always counted. Each window is appended once, when it closes.
    """
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    totals = TimeWindows(window_ms, lateness_ms=delay_ms).aggregate(
        parse_valid_lines(lines, KEY_LINE),
        ["event_key"],
        F.col("ts_ms"),
        **build_time_sum_aggregates(window_ms),
    )
    table = BatchLog(spark, f"{output}/windows", WINDOW_TOTALS_SCHEMA)
    run_streams(
        spark,
        checkpoint,
        every,
        emits_without_input=True,
        windows=finalize_time_sums(totals).writeStream.foreachBatch(table.append),
        quarantine=quarantine_invalid_lines(lines, KEY_LINE, output, keep_blank=False),
    )
    if (
        end_of_input
        and (state := read_state_store(spark, f"{checkpoint}/windows")) is not None
    ):
        open_windows = state.selectExpr(
            "key.event_key",
            "unix_millis(key.window.start) AS start_ms",
            "value.count AS n",
            "value.sum AS offset_sum",
        )
        table.append(finalize_time_sums(open_windows), FINAL_BATCH)
    end_ms_expr = f"start_ms + {window_ms} AS end_ms"
    return table.read().selectExpr("event_key", "start_ms", end_ms_expr, "n", "ts_sum")


def count_letter_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    delay_ms: int = SOURCE.delay_ms,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Count events per letter and window, updating the watermark after every event."""
    sink = ExactWindowSink(
        spark, output, checkpoint, WatermarkPolicy(delay_ms), window_ms
    )
    totals = _run_exact_windows(
        spark, sink, LETTER_LINE, source, output, checkpoint, every, end_of_input
    )
    return totals.selectExpr("event_key AS letter", "start_ms", "n")


def sum_exact_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    delay_ms: int = BOUNDED.delay_ms,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Count and sum keyed events per window, updating the watermark after every event.

    ``delay_ms`` bounds how far out of order events may be; 0 assumes ascending timestamps.
    """
    sink = ExactWindowSink(
        spark, output, checkpoint, WatermarkPolicy(delay_ms), window_ms
    )
    return _run_exact_windows(
        spark, sink, KEY_LINE, source, output, checkpoint, every, end_of_input
    )


def sum_marked_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    delay_ms: int = PUNCTUATED.delay_ms,
    marker: str = PUNCTUATED.marker,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Count and sum keyed events per window, advancing the watermark only on the ``marker`` key."""
    sink = ExactWindowSink(
        spark, output, checkpoint, WatermarkPolicy(delay_ms, marker), window_ms
    )
    return _run_exact_windows(
        spark, sink, KEY_LINE, source, output, checkpoint, every, end_of_input
    )


def divert_late_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC.delay_ms,
    every: str | None = None,
) -> DataFrame:
    """Split a stream into ``on_time`` and ``late`` readings using a per-sensor watermark."""
    schema = f"{READING_SCHEMA}, watermark_ms bigint"
    on_time_log, late_log = (
        BatchLog(spark, f"{output}/{name}", schema) for name in ("on_time", "late")
    )

    def write_batch(flagged: DataFrame, batch_id: int) -> None:
        with cached(flagged):
            run_concurrently(
                spark,
                lambda: on_time_log.append(flagged.where("NOT is_late"), batch_id),
                lambda: late_log.append(flagged.where("is_late"), batch_id),
            )

    handler = with_sensor_state(
        spark,
        f"{checkpoint}/newest_readings",
        remember_highest=F.col("ts_ms"),
        operator=partial(flag_late_per_sensor, delay_ms=delay_ms, window_ms=window_ms),
        emit=write_batch,
    )
    readings = read_readings_stream(spark, source)
    writer = readings.writeStream.foreachBatch(
        with_seq_ordering(handler, output, checkpoint)
    )
    run_streams(spark, checkpoint, every, readings=writer)
    return late_log.read()


def publish_window_totals(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC.delay_ms,
) -> DataFrame:
    """Write window totals for a stored feed's on-time events, and save late events separately."""
    totals_table, late_log = _open_correction_tables(spark, output)
    events = parse_valid_lines(
        read_parquet(spark, source, LINES_SCHEMA).select("seq", "line"), KEY_LINE
    )
    with cached(events), cached(
        flag_late_events(events, WatermarkPolicy(delay_ms), window_ms)
    ) as flagged:
        on_time_totals = window_totals(flagged.where("NOT is_late"), window_ms)
        run_concurrently(
            spark,
            lambda: totals_table.write(
                on_time_totals, _PUBLISHED, {"window_ms": window_ms}
            ),
            lambda: late_log.append(flagged.where("is_late"), _PUBLISHED),
        )
    return totals_table.read()


def correct_window_totals(spark: SparkSession, output: str) -> DataFrame:
    """Idempotently merge late events into the published totals and return the changed windows."""
    totals_table, late_log = _open_correction_tables(spark, output)
    if not (totals_table.numbers() and late_log.numbers()):
        raise FileNotFoundError(f"No totals have been published under {output}.")
    published = totals_table.read(before=_CORRECTED)
    late_totals = window_totals(
        late_log.read(), totals_table.marks(before=_CORRECTED)["window_ms"]
    )
    totals_table.write(merge_totals(published, late_totals), _CORRECTED)

    join_keys = ["event_key", "start_ms"]
    corrected = totals_table.read().toDF(*join_keys, "corrected_n", "corrected_sum")
    return (
        corrected.join(published, join_keys, "left")
        .where("NOT n <=> corrected_n")
        .selectExpr(
            *join_keys,
            "coalesce(n, 0) AS published_n",
            "IF(n IS NULL, 0, ts_sum) AS published_sum",
            "corrected_n",
            "corrected_sum",
        )
    )


def _open_correction_tables(
    spark: SparkSession, output: str
) -> tuple[SnapshotTable, BatchLog]:
    late_log = BatchLog(
        spark, f"{output}/late_events", "seq bigint, event_key string, ts_ms bigint"
    )
    return SnapshotTable(spark, f"{output}/totals", WINDOW_TOTALS_SCHEMA), late_log


def _run_exact_windows(
    spark: SparkSession,
    sink: ExactWindowSink,
    line_format: LineFormat,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None,
    end_of_input: bool,
) -> DataFrame:
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    handler = with_line_parsing(sink.add, line_format, output, keep_blank=False)
    writer = lines.writeStream.foreachBatch(
        with_seq_ordering(handler, output, checkpoint)
    )
    run_streams(spark, checkpoint, every, windows=writer)
    if end_of_input:
        sink.finish()
    return sink.closed.read()
