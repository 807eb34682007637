"""Reporting jobs that write their own output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.clock import DAY_MS, HOUR_MS, arrival_ms, floor_to_interval
from heatline.operators.keyed import build_daily_snapshots
from heatline.operators.routing import union_labelled
from heatline.operators.windows import TimeWindows
from heatline.sinks.tables import publish_table
from heatline.sources.tables import (
    DEVICE_FEED_SCHEMA,
    SENSOR_STATE_SCHEMA,
    read_parquet,
    read_readings,
)

# 2**14 registers: 8 kB per sketch and a standard error below 1%.
SKETCH_BITS = 14


def write_daily_snapshots(
    spark: SparkSession, source: str, initial: str, output: str
) -> DataFrame:
    """Write end-of-day snapshots of the keyed temperature table, partitioned by date."""
    initial_state = read_parquet(spark, initial, SENSOR_STATE_SCHEMA)
    snapshots = build_daily_snapshots(initial_state, read_readings(spark, source))
    return publish_table(snapshots, output, partition_by=["snapshot_date"])


def estimate_active_sensors(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write hourly HyperLogLog sketches and use them to estimate distinct sensors per hour and day."""
    feed = read_parquet(spark, source, DEVICE_FEED_SCHEMA).where(
        "sensor_id IS NOT NULL"
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), SKETCH_BITS)
    hourly = TimeWindows(HOUR_MS).aggregate(
        feed, [], arrival_ms(), n_rows=F.count("*"), ids=sketch
    )
    hourly_sketches = publish_table(hourly, output)
    daily_sketches = hourly_sketches.groupBy(
        floor_to_interval(F.col("start_ms"), DAY_MS).alias("start_ms")
    ).agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("ids").alias("ids"))
    sketches = union_labelled("grain", hour=hourly_sketches, day=daily_sketches)
    return sketches.withColumn("n_sensors", F.hll_sketch_estimate("ids")).drop("ids")
