"""Deduplicate readings that devices resend.

Readings with the same sensor and timestamp are duplicates. Their temperatures can differ and the
first arrival must be kept, which rules out ``dropDuplicates``: it keeps an arbitrary duplicate
within a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from heatline.operators.time_ranges import TimeRanges
from heatline.operators.windows import with_watermark
from heatline.sinks.tables import BatchLog

READING_KEY = ["sensor_id", "ts_ms"]


def append_first_arrivals(table: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's readings that are not yet in ``table``, however late they arrive.

    Spark's state store would have to hold a second copy of the full history for this. Instead, each
    batch is anti-joined against the table, reading only the time ranges that the batch covers.
    """
    time_ranges = TimeRanges.covering(batch, "ts_ms")
    existing = table.read().where(time_ranges.hold("ts_ms"))
    first_arrivals = batch.groupBy(*READING_KEY).agg(*_first_arrival_aggregates())
    new_readings = first_arrivals.join(existing, READING_KEY, "left_anti")
    table.append(new_readings.sortWithinPartitions("ts_ms"), batch_id)


def append_first_arrivals_within_watermark(
    readings: DataFrame, table: BatchLog, lateness_ms: int
) -> DataStreamWriter:
    """Like `append_first_arrivals`, but uses Spark's state store, which suits short triggers.

    Readings more than ``lateness_ms`` behind the latest are dropped and evicted from state.
    """
    # The current timestamp is fixed per batch, so it identifies the batch that first saw a reading.
    watermarked = with_watermark(readings, F.col("ts_ms"), lateness_ms)
    with_batch_time = watermarked.withColumn("batch_time", F.current_timestamp())
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    first_arrivals = with_batch_time.groupBy(*READING_KEY, "event_time").agg(
        *_first_arrival_aggregates(), is_new
    )
    return (
        first_arrivals.where("is_new")
        .writeStream.outputMode("update")
        .foreachBatch(table.append)
    )


def _first_arrival_aggregates() -> list[Column]:
    return [
        F.min("seq").alias("seq"),
        F.min_by("temperature", "seq").alias("temperature"),
    ]
