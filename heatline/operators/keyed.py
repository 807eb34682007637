"""Keyed table operations: latest values, upserts, change history and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.functions.clock import arrival_ms, utc_day
from heatline.operators.sequences import Sequences, last_non_null
from heatline.scratch import materialize


def get_latest_per_key(
    df: DataFrame, keys: list[str], *order_cols: Column | str
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Map-side aggregation avoids hot-key skew."""
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*values).select(*df.columns)


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key to a DataFrame whose join keys may be skewed.

    Adaptive query execution broadcasts the aggregate if it is small, and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle,
    so the rebalance hint discards the aggregate's existing partitioning.
    """
    return df.join(aggregate.hint("rebalance"), keys, how)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading by arrival order and its latest by event time."""
    latest_by_event_time = "max(struct(ts_ms, seq, temperature))"
    latest = readings.groupBy("sensor_id").agg(
        F.expr("max_by(ts_ms, seq) AS arrived_ts_ms"),
        F.expr("max_by(temperature, seq) AS arrived_temperature"),
        F.expr(f"{latest_by_event_time}.ts_ms AS newest_ts_ms"),
        F.expr(f"{latest_by_event_time}.temperature AS newest_temperature"),
    )
    return latest.withColumn("is_outdated", F.expr("arrived_ts_ms < newest_ts_ms"))


def upsert(table: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert each sensor's latest ``temperature`` into ``table``.

    Each row stores the ``seq`` that wrote it, so a redelivered line never overwrites a newer one.
    ``change_kind`` tracks changes since the table was initialised with all rows ``untouched``.
    An ``inserted`` row keeps that status when later readings update it.
    """
    updates = readings.select("sensor_id", "temperature", "seq")
    versions = table.unionByName(updates, allowMissingColumns=True)
    is_preexisting = "count_if(change_kind != 'inserted') > 0"
    return versions.groupBy("sensor_id").agg(
        F.expr(
            "IF(count(seq) = 0, max(temperature), max_by(temperature, seq)) AS temperature"
        ),
        F.expr(
            f"""CASE WHEN count(seq) = 0 THEN 'untouched' WHEN {is_preexisting} THEN 'updated'
                     ELSE 'inserted' END AS change_kind"""
        ),
        F.expr("max(seq) AS seq"),
    )


def apply_overrides(table: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply manual overrides to a keyed table, using each sensor's highest ``seq``."""
    latest_overrides = get_latest_per_key(overrides, ["sensor_id"], "seq")
    stored = table.withColumnRenamed("temperature", "stored")
    return stored.join(latest_overrides, "sensor_id", "full").selectExpr(
        "sensor_id",
        "ts",
        "IF(seq IS NULL, stored, temperature) AS temperature",
        "seq IS NOT NULL AS is_override",
    )


def reconcile(table: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare a keyed table with its feed: ``missing``, ``orphan``, ``current`` or ``stale``."""
    stored = table.selectExpr(
        "sensor_id", "temperature AS stored_temperature", "true AS is_stored"
    )
    latest = readings.groupBy("sensor_id").agg(
        F.expr("max_by(temperature, seq) AS feed_temperature")
    )
    return latest.join(stored, "sensor_id", "full").selectExpr(
        "sensor_id",
        "feed_temperature",
        "stored_temperature",
        """CASE WHEN is_stored IS NULL THEN 'missing'
                WHEN feed_temperature IS NULL THEN 'orphan'
                WHEN feed_temperature = stored_temperature THEN 'current'
                ELSE 'stale' END AS finding""",
    )


def compute_upserts_per_file(
    table: DataFrame, readings: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each file's insert or update per sensor, applying files in ``file_order``."""
    updates = readings.groupBy("file_name", "sensor_id").agg(
        F.max_by("temperature", "seq").alias("new_temperature")
    )
    with_file_order = materialize(
        join_aggregate(updates, files, ["file_name"]), "file-writes"
    )
    ordered = Sequences.of(
        with_file_order, ["sensor_id"], ["file_order"], is_stored=True
    )
    with_previous = ordered.running(
        written_before=last_non_null("new_temperature", inclusive=False)
    ).rows
    stored = table.selectExpr("sensor_id", "temperature AS stored", "true AS is_stored")
    return with_previous.join(stored, "sensor_id", "left").selectExpr(
        "file_name",
        "sensor_id",
        "IF(written_before IS NULL AND is_stored IS NULL, 'insert', 'update') AS change_kind",
        "coalesce(written_before, stored) AS old_temperature",
        "new_temperature",
    )


def arrival_days(df: DataFrame) -> list[int]:
    """Return the sorted distinct UTC arrival days. Only one row per day is collected."""
    return sorted(
        day for (day,) in df.select(utc_day(arrival_ms())).distinct().collect()
    )


def build_daily_snapshots(table: DataFrame, readings: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of the keyed table for each day on which readings arrived."""
    days = F.expr(
        f"CAST(array({', '.join(map(str, arrival_days(readings)))}) AS array<int>)"
    )
    daily_updates = readings.groupBy(
        "sensor_id", utc_day(arrival_ms()).alias("day")
    ).agg(
        F.max("seq").alias("last_seq"),
        F.max_by("temperature", "seq").alias("temperature"),
    )
    # Stored rows have a null day and seq, so they sort before all updates from the feed.
    versions = daily_updates.unionByName(table, allowMissingColumns=True)
    sensor_window = Window.partitionBy("sensor_id").orderBy("day")
    validity_ranges = versions.select(
        "sensor_id",
        "day",
        F.lead("day").over(sensor_window).alias("next_day"),
        F.max(F.struct("last_seq", "temperature")).over(sensor_window).alias("value"),
        days.alias("days"),
    )
    valid_days = "filter(days, d -> (day IS NULL OR d >= day) AND (next_day IS NULL OR d < next_day))"
    return validity_ranges.withColumn(
        "snapshot_day", F.explode(F.expr(valid_days))
    ).selectExpr(
        "date_from_unix_date(snapshot_day) AS snapshot_date",
        "sensor_id",
        "value.temperature",
        "value.last_seq",
    )
