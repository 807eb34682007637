"""Time, count and session windows over sensor and probe streams.

Where ``lateness_ms`` is optional, omitting it keeps every window open: no late data is dropped,
and state grows without bound. Set it for long-running jobs.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline import defaults
from heatline.functions.clock import (
    EPOCH,
    HOUR_MS,
    MINUTE_MS,
    arrival_ms,
    arrived_on,
    floor_to_interval,
)
from heatline.operators.keyed import arrival_days
from heatline.operators.routing import union_labelled
from heatline.operators.sessions import get_current_sessions, compute_session_changes
from heatline.operators.time_ranges import TimeRanges
from heatline.operators.windows import (
    CountWindows,
    TimeWindows,
    aggregate_probe_windows,
    roll_up_minima,
    summarise_minima,
    compute_window_minima,
)
from heatline.scratch import short_lived_scratch
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import BatchLog
from heatline.sources.lines import PROBE_LINE, SENSOR_LINE, parse_valid_lines
from heatline.sources.tables import (
    LINES_SCHEMA,
    read_readings,
    read_parquet_stream,
    read_readings_stream,
)
from heatline.streaming.intake import with_seq_ordering, with_line_parsing
from heatline.streaming.outputs import (
    UpdateOutput,
    get_latest_rows,
    quarantine_invalid_lines,
    quarantine_invalid_times,
)
from heatline.streaming.per_sensor import with_count_window_state
from heatline.streaming.runner import run_streams
from heatline.streaming.sessions import ProbeSessionSink

SESSION_CHANGES_SCHEMA = (
    "sensor_id string, start_ms bigint, end_ms bigint, n bigint, min_temperature double, "
    "arrival_days array<bigint>, is_removed boolean"
)


def window_sensor_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = defaults.WINDOW_MS,
    slide_ms: int = defaults.WINDOW_SLIDE_MS,
    group_size: int = defaults.COUNT_GROUP_SIZE,
    window_size: int = defaults.COUNT_WINDOW_SIZE,
    window_slide: int = defaults.COUNT_WINDOW_SLIDE,
    every: str | None = None,
) -> DataFrame:
    """Compute four window aggregations per sensor from one line stream, labelled by kind.

    ``tumbling`` and ``sliding`` are minima over arrival time. ``count_tumbling`` is the minimum of
    every ``group_size`` lines, and ``count_sliding`` is the sum of the last ``window_size`` lines,
    emitted every ``window_slide`` lines. Each line is parsed once. The time windows use one
    aggregation each and no streaming state: a batch rereads only the affected time ranges from
    their output tables.
    """
    time_windows = {
        "tumbling": TimeWindows(window_ms),
        "sliding": TimeWindows(window_ms, slide_ms),
    }
    count_windows = {
        "count_tumbling": CountWindows.minimum(group_size),
        "count_sliding": CountWindows.rounded_sum(window_size, window_slide),
    }
    schema = "sensor_id string, window_id bigint, temperature double, last_ts bigint"
    tables = {
        kind: BatchLog(spark, f"{output}/{kind}", schema)
        for kind in time_windows | count_windows
    }
    keys = ["sensor_id", "window_id"]
    null_last_ts = "bigint(NULL) AS last_ts"

    def append_minima(
        kind: str, arrivals: DataFrame, affected_ranges: TimeRanges, batch_id: int
    ) -> None:
        new_rows = (
            time_windows[kind]
            .assign(arrivals, F.col("at_ms"))
            .withColumnRenamed("start_ms", keys[1])
        )
        existing_rows = (
            tables[kind]
            .read()
            .where(affected_ranges.preceded(window_ms).hold("window_id"))
        )
        minima = (
            new_rows.unionByName(existing_rows, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.expr("min(temperature) AS temperature"),
                F.expr(
                    "max_by(ts, seq) AS last_ts" if kind == "tumbling" else null_last_ts
                ),
                F.expr("count(seq) > 0 AS has_changed"),
            )
        )
        tables[kind].append(minima.where("has_changed"), batch_id)

    def update_time_windows(readings: DataFrame, batch_id: int) -> None:
        arrivals = readings.withColumn("at_ms", arrival_ms())
        affected_ranges = TimeRanges.covering(arrivals, "at_ms")
        append_tasks = [
            partial(append_minima, kind, arrivals, affected_ranges, batch_id)
            for kind in time_windows
        ]
        run_concurrently(spark, *append_tasks)

    def append_completed_windows(kind: str, numbered: DataFrame, batch_id: int) -> None:
        completed_windows = numbered.where(count_windows[kind].ends_here()).selectExpr(
            "sensor_id",
            "reading_no AS window_id",
            f"{kind} AS temperature",
            null_last_ts,
        )
        tables[kind].append(completed_windows, batch_id)

    def write_count_windows(numbered: DataFrame, batch_id: int) -> None:
        append_tasks = [
            partial(append_completed_windows, kind, numbered, batch_id)
            for kind in count_windows
        ]
        run_concurrently(spark, *append_tasks)

    update_count_windows = with_count_window_state(
        spark, f"{checkpoint}/last_lines", count_windows, write_count_windows
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            *[
                partial(fn, readings, batch_id)
                for fn in (update_time_windows, update_count_windows)
            ],
        )

    handler = with_seq_ordering(
        with_line_parsing(process_batch, SENSOR_LINE, output), output, checkpoint
    )
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    run_streams(
        spark, checkpoint, every, windows=lines.writeStream.foreachBatch(handler)
    )
    results = {
        kind: get_latest_rows(tables[kind].read_with_batch(), keys)
        for kind in time_windows
    }
    return union_labelled(
        "kind", **results, **{kind: tables[kind].read() for kind in count_windows}
    )


def window_by_wall_clock(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = defaults.WINDOW_MS,
    slide_ms: int = defaults.WINDOW_SLIDE_MS,
    every: str | None = None,
) -> DataFrame:
    """Compute each sensor's minimum temperature over tumbling and sliding processing-time windows.

    Each line is assigned its micro-batch timestamp, which is stable across retries. Windows are
    evicted from state once processing time has passed them.
    """
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    readings = parse_valid_lines(lines, SENSOR_LINE)
    processing_time_ms = F.unix_millis(F.current_timestamp())
    tables = {}
    for kind, slide in {"tumbling": None, "sliding": slide_ms}.items():
        windows = TimeWindows(window_ms, slide, lateness_ms=0)
        minima = compute_window_minima(
            readings, windows, processing_time_ms, last_of="ts"
        )
        tables[kind] = UpdateOutput(
            minima, f"{output}/{kind}", ["sensor_id", "start_ms"]
        )
    writers = {kind: table.writer() for kind, table in tables.items()}
    quarantine = quarantine_invalid_lines(lines, SENSOR_LINE, output)
    run_streams(spark, checkpoint, every, quarantine=quarantine, **writers)
    return union_labelled(
        "kind", **{kind: table.read() for kind, table in tables.items()}
    )


def reduce_probe_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = defaults.WINDOW_MS,
    slide_ms: int = defaults.PROBE_SLIDE_MS,
    lateness_ms: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate a stream of probe lines over sliding windows (tumbling if ``slide_ms == window_ms``)."""
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    windows = TimeWindows(window_ms, slide_ms, lateness_ms)
    aggregates = aggregate_probe_windows(parse_valid_lines(lines, PROBE_LINE), windows)
    table = UpdateOutput(aggregates, f"{output}/windows", ["probe_id", "start_ms"])
    quarantine = quarantine_invalid_lines(lines, PROBE_LINE, output)
    run_streams(spark, checkpoint, every, windows=table.writer(), quarantine=quarantine)
    return table.read()


def reduce_probe_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    gap_ms: int = defaults.PROBE_SESSION_GAP_MS,
    lateness_ms: int = MINUTE_MS,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Aggregate a stream of probe lines into event-time sessions, appending each when it closes.

    Readings more than ``lateness_ms`` behind those of earlier batches go to the ``late`` table.
    """
    sink = ProbeSessionSink(spark, output, checkpoint, gap_ms, lateness_ms)
    handler = with_line_parsing(sink.add, PROBE_LINE, output)
    lines = read_parquet_stream(spark, source, LINES_SCHEMA)
    run_streams(
        spark, checkpoint, every, sessions=lines.writeStream.foreachBatch(handler)
    )
    if end_of_input:
        sink.finish()
    return sink.closed.read()


def roll_up_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_ms: int = defaults.WINDOW_MS,
    lateness_ms: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Roll up a stream's short-window minima to minute and hour grains per sensor.

    Streaming state holds the minute aggregates. An hour is recomputed from its minutes whenever
    one of them changes.
    """
    keys = ["sensor_id", "start_ms"]
    minute_windows = TimeWindows(MINUTE_MS, lateness_ms=lateness_ms)
    readings = read_readings_stream(spark, source, in_any_order=lateness_ms is None)
    per_minute = summarise_minima(readings, minute_windows, window_ms)
    minute_log = BatchLog(spark, f"{output}/minute", per_minute.schema)
    hourly_log = BatchLog(spark, f"{output}/hour", per_minute.schema)
    hour = floor_to_interval(F.col("start_ms"), HOUR_MS).alias("hour")

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        minute_log.append(updates.sortWithinPartitions("start_ms"), batch_id)
        affected_hours = minute_log.read_batches([batch_id]).select("sensor_id", hour)
        range_filter = (
            TimeRanges.covering(affected_hours, "hour")
            .extended(HOUR_MS)
            .hold("start_ms")
        )
        candidates = minute_log.read_with_batch().where(range_filter).select("*", hour)
        affected_minutes = candidates.join(
            affected_hours.distinct(), affected_hours.columns, "left_semi"
        ).drop("hour")
        hourly_log.append(
            roll_up_minima(get_latest_rows(affected_minutes, keys), HOUR_MS), batch_id
        )

    writer = per_minute.writeStream.outputMode("update").foreachBatch(write_batch)
    extra_writers = (
        {}
        if lateness_ms is None
        else {"quarantine": quarantine_invalid_times(readings, output)}
    )
    run_streams(spark, checkpoint, every, minutes=writer, **extra_writers)
    return union_labelled(
        "grain",
        minute=get_latest_rows(minute_log.read_with_batch(), keys),
        hour=get_latest_rows(hourly_log.read_with_batch(), keys),
    )


def merge_day_into_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    day: date,
    gap_ms: int = defaults.SENSOR_SESSION_GAP_MS,
) -> DataFrame:
    """Merge the readings that arrived on one UTC day into the session table, unless already loaded.

    Each load appends its session inserts and deletes to the changelog in a single write. Unchanged
    sessions are never rewritten.
    """
    changelog = _open_session_changelog(spark, output)
    epoch_day = (day - EPOCH).days
    if not changelog.has(epoch_day):
        new_readings = read_readings(spark, source).where(arrived_on(epoch_day))
        with short_lived_scratch():
            changes = compute_session_changes(
                get_current_sessions(changelog.read()), new_readings, epoch_day, gap_ms
            )
            changelog.append(changes.sortWithinPartitions("start_ms"), epoch_day)
    return get_current_sessions(changelog.read())


def backfill_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    gap_ms: int = defaults.SENSOR_SESSION_GAP_MS,
) -> DataFrame:
    """Run the daily session load for each day of a stored feed, in date order."""
    for epoch_day in arrival_days(read_readings(spark, source)):
        merge_day_into_sessions(
            spark, source, output, EPOCH + timedelta(epoch_day), gap_ms
        )
    return get_current_sessions(_open_session_changelog(spark, output).read())


def _open_session_changelog(spark: SparkSession, output: str) -> BatchLog:
    """Return the session changelog, whose batch IDs are days since the Unix epoch."""
    return BatchLog(spark, f"{output}/sessions", SESSION_CHANGES_SCHEMA)
