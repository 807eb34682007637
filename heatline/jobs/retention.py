"""Retention job that limits the size of the readings table by rolling up expired rows by hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.clock import (
    DAY_MS,
    EPOCH,
    HOUR_MS,
    arrived_on,
    floor_to_interval,
)
from heatline.operators.keyed import arrival_days
from heatline.operators.routing import union_labelled
from heatline.operators.time_ranges import TimeRanges
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.sources.tables import READING_SCHEMA, read_readings
from heatline.streaming.outputs import get_latest_rows, get_latest_rows_before_batch

_SUMMARY_KEYS = ["sensor_id", "start_ms"]
_SUMMARY_SCHEMA = (
    "sensor_id string, start_ms bigint, n bigint, first_seq bigint, min_temperature double, "
    "max_temperature double, temperature_sum double"
)


def load_with_retention(
    spark: SparkSession,
    source: str,
    output: str,
    day: date | None = None,
    days_kept: int = 0,
) -> DataFrame:
    """Load readings for one UTC arrival day, or for every day in order, and roll up expired rows.

    Readings more than ``days_kept`` days older than the start of that day are removed from
    ``readings`` and upserted into ``hours``, where late arrivals update the existing summary.
    Days that are already loaded are skipped, and an interrupted load is completed first.
    Returns the union of both tables, labelled with the tiers ``raw`` and ``hour``.
    """
    feed = read_readings(spark, source)
    readings_table = SnapshotTable(
        spark, f"{output}/readings", READING_SCHEMA, versions_kept=1
    )
    hourly_log = BatchLog(spark, f"{output}/hours", _SUMMARY_SCHEMA)

    def load_day(batch_id: int, days: list[int]) -> None:
        new_readings = feed.where(arrived_on(days[-1])).drop("arrived_at")
        all_readings = new_readings.unionByName(readings_table.read(before=batch_id))
        is_expired = F.col("ts_ms") < (days[-1] - days_kept) * DAY_MS
        updates = _merge_hourly_summaries(
            all_readings.where(is_expired), hourly_log, batch_id, days[-1]
        )
        hourly_log.append(updates, batch_id, {"days": days})
        readings_table.write(all_readings.where(~is_expired), batch_id)

    loaded_days = hourly_log.marks().get("days", [])
    if readings_table.next_number() < len(loaded_days):
        load_day(len(loaded_days) - 1, loaded_days)
    for epoch_day in [(day - EPOCH).days] if day else arrival_days(feed):
        if epoch_day not in loaded_days:
            loaded_days.append(epoch_day)
            load_day(len(loaded_days) - 1, loaded_days)

    summaries = get_latest_rows(hourly_log.read_with_batch(), _SUMMARY_KEYS)
    tiers = union_labelled(
        "tier", raw=_to_summary_rows(readings_table.read()), hour=summaries
    )
    return tiers.selectExpr(
        "* EXCEPT (temperature_sum)", "temperature_sum / n AS mean_temperature"
    )


def _to_summary_rows(readings: DataFrame) -> DataFrame:
    min_max_exprs = [
        f"temperature AS {name}" for name in ("min_temperature", "max_temperature")
    ]
    return readings.selectExpr(
        "sensor_id",
        "ts_ms AS start_ms",
        "1L AS n",
        "seq AS first_seq",
        *min_max_exprs,
        "temperature AS temperature_sum",
    )


def _merge_hourly_summaries(
    expired: DataFrame, hourly_log: BatchLog, batch_id: int, epoch_day: int
) -> DataFrame:
    """Return the hourly summaries created or updated by the expired readings."""
    new_rows = _to_summary_rows(expired).withColumn(
        "start_ms", floor_to_interval(F.col("start_ms"), HOUR_MS)
    )
    range_filter = TimeRanges.covering(new_rows, "start_ms", epoch_day).hold("start_ms")
    partial_summaries = new_rows.selectExpr("*", "true AS is_new").unionByName(
        get_latest_rows_before_batch(hourly_log, batch_id, _SUMMARY_KEYS, range_filter),
        allowMissingColumns=True,
    )
    merged = partial_summaries.groupBy(*_SUMMARY_KEYS).agg(
        F.expr("sum(n) AS n"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("min(min_temperature) AS min_temperature"),
        F.expr("max(max_temperature) AS max_temperature"),
        F.expr("sum(temperature_sum) AS temperature_sum"),
        F.expr("any(is_new) AS has_changed"),
    )
    return merged.where("has_changed").sortWithinPartitions("start_ms")
