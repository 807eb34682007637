"""Streaming alerts for rising temperatures and inactive sensors.

The rising-temperature rules require event-time order, so readings are buffered for ``lateness_ms``
and later arrivals go to the ``late`` table. With ``lateness_ms=None``, no reading is late and all
alerts are written at the end of the input. With ``cap_at_arrival``, future-dated readings caused by
clock skew stay buffered instead of advancing the watermark and making other sensors' readings late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.defaults import ALERT_INTERVAL_MS
from heatline.functions.clock import MINUTE_MS, SECOND_MS
from heatline.functions.formats import format_rising_alert, format_silence_alert
from heatline.sinks.tables import BatchLog
from heatline.sources.lines import SENSOR_LINE, LineFormat, parse_lines
from heatline.sources.tables import (
    DEVICE_FEED_SCHEMA,
    LINES_SCHEMA,
    filter_valid_readings,
    read_parquet_stream,
)
from heatline.sources.topic import decode_valid_messages
from heatline.streaming.alerts import SilenceRule, StreakRule, TimerRule
from heatline.streaming.consumer import TopicConsumer
from heatline.streaming.event_order import EventTimeBuffer
from heatline.streaming.intake import with_seq_ordering, with_line_parsing
from heatline.streaming.outputs import BatchHandler
from heatline.streaming.runner import run_streams
from heatline.streaming.watchdog import detect_processing_time_inactivity

# Sensor line timestamps are epoch seconds; values at or above this limit must be in another unit.
EPOCH_SECONDS_LIMIT = 10**10


def alert_on_rising_streaks(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval_ms: int = ALERT_INTERVAL_MS,
    lateness_ms: int | None = MINUTE_MS,
    cap_at_arrival: bool = True,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Stream sensor lines and alert when a temperature rises and does not fall for the interval."""
    schema = "sensor_id string, rise_ts bigint, alert_ts bigint, message string"
    alerts = BatchLog(spark, f"{output}/alerts", schema)
    alert_columns = {
        "rise_ts": F.expr(f"rise_ms DIV {SECOND_MS}"),
        "alert_ts": F.expr(f"alert_ms DIV {SECOND_MS}"),
        "message": format_rising_alert(
            F.col("sensor_id"), F.col("alert_ms"), interval_ms
        ),
    }

    def write_alerts(alerts_df: DataFrame, batch_id: int) -> None:
        alerts.append(alerts_df.withColumns(alert_columns), batch_id)

    rule = StreakRule(spark, f"{checkpoint}/streaks", interval_ms, write_alerts)
    buffer = EventTimeBuffer(
        spark, output, checkpoint, rule.apply, lateness_ms, cap_at_arrival
    )
    time_columns = {
        "ts_ms": F.col("ts") * SECOND_MS,
        "arrived_at": F.timestamp_seconds(F.unix_seconds("arrived_at")),
    }

    def buffer_batch(readings_df: DataFrame, batch_id: int) -> None:
        buffer.admit(readings_df.withColumns(time_columns), batch_id)

    handler = with_seq_ordering(
        with_line_parsing(
            buffer_batch, SENSOR_LINE, output, parse=_parse_epoch_second_lines
        ),
        output,
        checkpoint,
    )
    lines_df = read_parquet_stream(spark, source, LINES_SCHEMA)
    run_streams(
        spark, checkpoint, every, alerts=lines_df.writeStream.foreachBatch(handler)
    )
    if end_of_input:
        buffer.drain()
    return alerts.read()


def alert_on_rise_timers(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval_ms: int = ALERT_INTERVAL_MS,
    lateness_ms: int | None = MINUTE_MS,
    cap_at_arrival: bool = True,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Set an alert timer for each temperature rise in a stream; a fall cancels only the latest."""
    alerts = BatchLog(spark, f"{output}/alerts", "sensor_id string, alert_ms bigint")
    rule = TimerRule(spark, f"{checkpoint}/timers", interval_ms, alerts.append)
    buffer = EventTimeBuffer(
        spark, output, checkpoint, rule.apply, lateness_ms, cap_at_arrival
    )
    readings_df = filter_valid_readings(
        read_parquet_stream(spark, source, DEVICE_FEED_SCHEMA)
    )
    handler = with_seq_ordering(buffer.admit, output, checkpoint)
    run_streams(
        spark, checkpoint, every, alerts=readings_df.writeStream.foreachBatch(handler)
    )
    if end_of_input:
        buffer.drain()
    return alerts.read()


def alert_on_silence(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval_ms: int = ALERT_INTERVAL_MS,
    every: str | None = None,
) -> DataFrame:
    """Consume the sensor topic and alert once for each period of sensor inactivity.

    Inactivity is measured by message append time, so reruns produce the same alerts.
    """
    alerts, write_alerts = _create_silence_alert_sink(spark, output, interval_ms)
    consumer = TopicConsumer(spark, source, output, checkpoint, in_any_order=False)
    rule = SilenceRule(
        spark, output, f"{checkpoint}/last_messages", interval_ms, write_alerts
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        rule.apply(messages_df, batch_id, consumer.clock_ms)

    run_streams(
        spark,
        checkpoint,
        every,
        alerts=consumer.writer(process_batch, keep_copies=True),
    )
    return alerts.read()


def alert_on_silence_by_wall_clock(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval_ms: int = ALERT_INTERVAL_MS,
    every: str = "10 seconds",
) -> DataFrame:
    """Alert on inactive sensors using processing time, even when the entire topic is idle.

    Runs until stopped.
    """
    alerts, write_alerts = _create_silence_alert_sink(spark, output, interval_ms)
    consumer = TopicConsumer(spark, source, output, checkpoint, in_any_order=False)
    alerts_df = detect_processing_time_inactivity(
        decode_valid_messages(consumer.messages), interval_ms
    )
    run_streams(
        spark,
        checkpoint,
        every,
        emits_without_input=True,
        alerts=alerts_df.writeStream.foreachBatch(write_alerts),
        quarantine=consumer.writer(
            emit=lambda messages_df, batch_id: None, keep_copies=True
        ),
    )
    return alerts.read()


def _create_silence_alert_sink(
    spark: SparkSession, output: str, interval_ms: int
) -> tuple[BatchLog, BatchHandler]:
    """Return the inactivity alert table and a batch handler that formats and appends alerts."""
    schema = (
        "sensor_id string, alert_ms bigint, last_ts bigint, last_temperature double"
    )
    alerts = BatchLog(spark, f"{output}/alerts", f"{schema}, message string")
    alert_columns = {
        "last_ts": F.col("ts_ms"),
        "last_temperature": F.col("temperature"),
        "message": format_silence_alert(F.col("sensor_id"), interval_ms),
    }
    return alerts, lambda df, batch_id: alerts.append(
        df.withColumns(alert_columns), batch_id
    )


def _parse_epoch_second_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Apply `parse_lines` and also reject timestamps outside the valid epoch-second range."""
    out_of_range = f"outcome = 'ok' AND NOT (ts >= 0 AND ts < {EPOCH_SECONDS_LIMIT})"
    outcome = F.expr(f"IF({out_of_range}, 'time_out_of_range', outcome)")
    return parse_lines(lines, line_format).withColumn("outcome", outcome)
