"""Time-weighted aggregation and resampling, to avoid bias from irregular reporting intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import MINUTE_MS, floor_to_interval
from heatline.operators.rolling import order_by_event_time
from heatline.operators.sequences import next_row_value


def compute_heat_exposure(
    readings: DataFrame, threshold: float, period_ms: int, hold_ms: int
) -> DataFrame:
    """Compute heat exposure above ``threshold`` per sensor and event-time period.

    Each reading is forward-filled until the next, for at most ``hold_ms``. ``covered_ms`` is the
    duration covered, ``mean_temperature`` its time-weighted mean, ``high_ms`` the duration above
    the threshold, and ``degree_minutes`` the excess temperature integrated over time.
    """
    with_next = (
        order_by_event_time(readings).running(next_ms=next_row_value("ts_ms")).rows
    )
    intervals = with_next.withColumn(
        "until_ms", F.expr(f"least(next_ms, try_add(ts_ms, {hold_ms}))")
    )
    period_starts = F.sequence(
        floor_to_interval(F.col("ts_ms"), period_ms),
        F.col("until_ms") - 1,
        F.lit(period_ms),
    )
    segments = (
        intervals.where("until_ms > ts_ms")
        .withColumn("start_ms", F.explode(period_starts))
        .selectExpr(
            "sensor_id",
            "start_ms",
            "temperature",
            f"greatest(temperature - {threshold}, 0) AS excess",
            f"least(until_ms - start_ms, {period_ms}) - greatest(ts_ms - start_ms, 0) AS held_ms",
        )
    )
    return segments.groupBy("sensor_id", "start_ms").agg(
        F.expr("sum(held_ms) AS covered_ms"),
        F.expr("sum(held_ms * temperature) / sum(held_ms) AS mean_temperature"),
        F.expr("sum(IF(excess > 0, held_ms, 0)) AS high_ms"),
        F.expr(f"sum(held_ms * excess) / {MINUTE_MS} AS degree_minutes"),
    )


def resample(readings: DataFrame, step_ms: int, gap_ms: int) -> DataFrame:
    """Resample each sensor's ``temperature`` at timestamps ``at_ms``, the multiples of ``step_ms``.

    Values are linearly interpolated between adjacent readings, except across gaps longer than
    ``gap_ms``. Readings with the same timestamp are deduplicated, keeping the last to arrive.
    """
    next_reading = next_row_value("struct(ts_ms, temperature)")
    deduplicated = (
        order_by_event_time(readings)
        .running(next=next_reading)
        .where("NOT next.ts_ms <=> ts_ms")
    )
    with_next = deduplicated.running(next=next_reading).rows
    can_interpolate = f"try_subtract(next.ts_ms, ts_ms) <= {gap_ms}"
    intervals = with_next.selectExpr(
        "sensor_id",
        "ts_ms",
        "temperature",
        f"IF({can_interpolate}, next.ts_ms - 1, ts_ms) AS last_ms",
        f"IF({can_interpolate}, (next.temperature - temperature) / (next.ts_ms - ts_ms), 0) AS slope",
    )
    time_grid = F.sequence(
        floor_to_interval(F.col("ts_ms"), step_ms), F.col("last_ms"), F.lit(step_ms)
    )
    return (
        intervals.withColumn("at_ms", F.explode(time_grid))
        .where("at_ms >= ts_ms")
        .selectExpr(
            "sensor_id", "at_ms", "temperature + slope * (at_ms - ts_ms) AS temperature"
        )
    )
