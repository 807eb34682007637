"""Alerts, reminders and shared-outage detection for sensors that stop reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import DAY_MS, arrival_ms, floor_to_interval, utc_day
from heatline.operators.graphs import connected_components
from heatline.operators.keyed import join_aggregate
from heatline.operators.sessions import activity_cells, find_gaps
from heatline.scratch import materialize


def silences(readings: DataFrame, interval_ms: int) -> DataFrame:
    """Return an alert per event-time gap over ``interval_ms`` and after a sensor's last reading."""
    last_reading = F.max(F.struct("ts_ms", "seq", "temperature"))
    cells = activity_cells(readings, F.col("ts_ms"), interval_ms, last=last_reading)
    return find_gaps(cells, interval_ms).selectExpr(
        "sensor_id",
        "last_ms",
        "last.temperature AS last_temperature",
        f"try_add(last_ms, {interval_ms}) AS alert_ms",
        "resumed_ms",
    )


def count_daily_reminders(readings: DataFrame, interval_ms: int) -> DataFrame:
    """Count alerts that repeat every ``interval_ms`` without an arrival, per sensor and UTC date.

    Open gaps end at the feed's last arrival. Counts are computed without generating alert rows.
    """
    cells = activity_cells(readings, arrival_ms(), interval_ms)
    feed_end = cells.agg(F.max("last_ms")).scalar()
    gaps = find_gaps(cells, interval_ms).withColumn(
        "end_ms", F.coalesce("resumed_ms", feed_end)
    )
    days = F.explode(F.sequence(utc_day(F.col("last_ms")), utc_day(F.col("end_ms"))))
    daily_gaps = gaps.withColumn("day", days).selectExpr(
        "sensor_id",
        "day",
        "last_ms",
        f"greatest(day * {DAY_MS} - 1 - last_ms, 0) DIV {interval_ms} + 1 AS first_no",
        f"(least(end_ms, (day + 1) * {DAY_MS}) - 1 - last_ms) DIV {interval_ms} AS last_no",
    )
    alert_date = F.date_from_unix_date("day").alias("alert_date")
    return (
        daily_gaps.where("first_no <= last_no")
        .groupBy("sensor_id", alert_date)
        .agg(
            F.expr("sum(last_no - first_no + 1) AS n_alerts"),
            F.expr(f"min(last_ms + first_no * {interval_ms}) AS first_alert_ms"),
            F.expr(f"max(last_ms + last_no * {interval_ms}) AS last_alert_ms"),
        )
    )


def outage_groups(
    readings: DataFrame, interval_ms: int, tolerance_ms: int
) -> DataFrame:
    """Group sensors that are connected, directly or transitively, by shared outages.

    Two silences match if they have the same start and end buckets of width ``tolerance_ms``. Each
    sensor is linked to one representative per outage rather than to every other sensor, so the
    edge count is linear in the number of silences.
    """
    gaps = find_gaps(activity_cells(readings, F.col("ts_ms"), interval_ms), interval_ms)
    outage_keys = ["from_ms", "until_ms"]
    bucketed_gaps = materialize(
        gaps.select(
            "sensor_id",
            floor_to_interval(F.col("last_ms"), tolerance_ms).alias("from_ms"),
            floor_to_interval(F.col("resumed_ms"), tolerance_ms).alias("until_ms"),
        ),
        "silences",
    )
    closed_gaps = bucketed_gaps.where("until_ms IS NOT NULL")
    representatives = closed_gaps.groupBy(*outage_keys).agg(
        F.min("sensor_id").alias("anchor")
    )
    edges = join_aggregate(closed_gaps, representatives, outage_keys).selectExpr(
        "sensor_id AS a", "anchor AS b"
    )

    members = materialize(connected_components(edges), "outage-groups")
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS first"), F.expr("count(*) AS n")
    )
    sensor_groups = join_aggregate(members, groups, ["component"]).withColumnRenamed(
        "node", "sensor_id"
    )
    # Every sensor has exactly one open-ended gap, so this returns one row per sensor.
    return (
        bucketed_gaps.where("until_ms IS NULL")
        .join(sensor_groups, "sensor_id", "left")
        .selectExpr(
            "sensor_id",
            "coalesce(first, sensor_id) AS group_id",
            "coalesce(n, 1) AS group_size",
        )
    )
