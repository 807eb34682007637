"""Row-by-row reference implementations in plain Python, used to verify the Spark results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heatline.sources.tables import READING_SCHEMA


class Reading(NamedTuple):
    seq: int
    sensor_id: str
    ts_ms: int
    temperature: float


def make_readings(rows: Iterable[tuple]) -> list[Reading]:
    """Build readings from (sensor_id, ts_ms, temperature) tuples given in arrival order."""
    return [Reading(seq, *row) for seq, row in enumerate(rows)]


def to_dataframe(spark: SparkSession, readings: list[Reading]) -> DataFrame:
    """Convert readings to a DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist([r._asdict() for r in readings]), READING_SCHEMA
    )


def load_valid_readings(data_dir: str) -> list[Reading]:
    """Load the readings in ``data_dir`` that have no nulls and a finite temperature."""
    table = pq.read_table(
        f"{data_dir}/sensor_readings.parquet", columns=list(Reading._fields)
    )
    readings = [Reading(**row) for row in table.to_pylist()]
    return [r for r in readings if None not in r and math.isfinite(r.temperature)]


def group_by_sensor(
    readings: Iterable[Reading], by_time: bool = True
) -> dict[str, list[Reading]]:
    """Group readings by sensor, in event-time or arrival order."""
    histories = defaultdict(list)
    for reading in sorted(
        readings, key=lambda r: (r.ts_ms, r.seq) if by_time else r.seq
    ):
        histories[reading.sensor_id].append(reading)
    return histories


def compute_timer_alerts(
    readings: Iterable[Reading], interval_ms: int
) -> list[tuple[str, int]]:
    """Return the sensor ID and expiry time of every timer that fires."""
    alerts = []
    for sensor, history in group_by_sensor(readings).items():
        timers, last_timer, prev_temperature = set(), None, 0.0
        for reading in history:
            if expired := {timer for timer in timers if timer < reading.ts_ms}:
                alerts += [(sensor, timer) for timer in expired]
                timers, last_timer = timers - expired, None
            if reading.temperature > prev_temperature:
                last_timer = reading.ts_ms + interval_ms
                timers.add(last_timer)
            elif reading.temperature < prev_temperature:
                timers, last_timer = timers - {last_timer}, None
            prev_temperature = reading.temperature
        alerts += [(sensor, timer) for timer in timers]
    return sorted(alerts)


def compute_streak_alerts(
    readings: Iterable[Reading], interval_ms: int
) -> list[tuple[str, int]]:
    """Return (sensor ID, start time) for each rising streak with no drop within ``interval_ms``."""
    alerts = []
    for sensor, history in group_by_sensor(readings).items():
        streak_start_ms, prev_temperature = None, 0.0
        for reading in history:
            if reading.temperature < prev_temperature:
                if (
                    streak_start_ms is not None
                    and reading.ts_ms > streak_start_ms + interval_ms
                ):
                    alerts.append((sensor, streak_start_ms))
                streak_start_ms = None
            elif reading.temperature > prev_temperature and streak_start_ms is None:
                streak_start_ms = reading.ts_ms
            prev_temperature = reading.temperature
        if streak_start_ms is not None:
            alerts.append((sensor, streak_start_ms))
    return sorted(alerts)


def smoothed(readings: Iterable[Reading], alpha: float) -> dict[int, float]:
    """Return the per-sensor exponential moving average of temperature, keyed by ``seq``."""
    ema_by_seq = {}
    for history in group_by_sensor(readings, by_time=False).values():
        ema = history[0].temperature
        for reading in history:
            ema = ema_by_seq[reading.seq] = (
                alpha * reading.temperature + (1 - alpha) * ema
            )
    return ema_by_seq


def outage_groups(readings: Iterable[Reading]) -> list[tuple[str, str, int]]:
    """Return each sensor with the minimum ID and size of its group, linked by shared outages."""
    histories = group_by_sensor(readings)
    outages = defaultdict(set)
    for sensor, history in histories.items():
        for prev, curr in pairwise(history):
            if curr.ts_ms - prev.ts_ms > 120_000:
                outages[prev.ts_ms // 5_000, curr.ts_ms // 5_000].add(sensor)
    groups = {sensor: {sensor} for sensor in histories}
    for sensors in outages.values():
        merged = set().union(*[groups[sensor] for sensor in sensors])
        groups |= dict.fromkeys(merged, merged)
    return sorted(
        (sensor, min(group, key=str.encode), len(group))
        for sensor, group in groups.items()
    )
