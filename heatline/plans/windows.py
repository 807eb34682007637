"""Time, count and session window queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline import defaults
from heatline.jobs import windows as jobs
from heatline.operators.windows import (
    CountWindows,
    TimeWindows,
    aggregate_probe_windows,
    compute_window_minima,
    with_count_windows,
)
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.lines import PROBE_LINE, parse_valid_lines
from heatline.sources.tables import read_table, load_device_readings, table_path
from heatline.streaming.replay import replay, replay_readings

# Probe timestamps have at most 13 digits, so no reading can be this late.
UNBOUNDED_PROBE_LATENESS_MS = 10**13

_PROBE_AGGREGATES_SQL = """count(*) AS n, round(sum(temperature), 6) AS temperature_sum,
    arg_min(ts_ms, seq) + count(*) - 1 AS reduced_ms"""

TUMBLING_MINIMA_SQL = f"""
WITH {sql.READINGS}
SELECT sensor_id, {sql.floor_to_interval("ts_ms", 5_000)} AS start_ms, count(*) AS n,
    min(temperature) AS min_temperature, arg_max(ts_ms, seq) AS last_ts_ms
FROM readings GROUP BY ALL
"""


def tumbling_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per five-second tumbling event-time window."""
    windows = TimeWindows(defaults.WINDOW_MS)
    return compute_window_minima(
        load_device_readings(spark, data_dir), windows, F.col("ts_ms"), last_of="ts_ms"
    )


SLIDING_MINIMA_SQL = f"""
WITH {sql.READINGS},
placed AS (SELECT *, {sql.floor_to_interval("ts_ms", 3_000)} - unnest([0, 3000]) AS start_ms FROM readings)
SELECT sensor_id, start_ms, count(*) AS n, min(temperature) AS min_temperature
FROM placed WHERE ts_ms - start_ms < 5000 GROUP BY ALL
"""


def sliding_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per five-second window with a three-second slide."""
    windows = TimeWindows(defaults.WINDOW_MS, defaults.WINDOW_SLIDE_MS)
    return compute_window_minima(
        load_device_readings(spark, data_dir), windows, F.col("ts_ms")
    )


GROUP_MINIMA_SQL = f"""
WITH {sql.READINGS},
grouped AS (
    SELECT *, (row_number() OVER by_arrival + 4) // 5 AS group_no
    FROM readings WINDOW {sql.BY_ARRIVAL})
SELECT sensor_id, group_no, min(seq) AS first_seq, max(seq) AS last_seq,
    min(temperature) AS min_temperature
FROM grouped GROUP BY ALL HAVING count(*) = 5
"""


def count_tumbling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per complete tumbling window of five readings."""
    windows = CountWindows.minimum(defaults.COUNT_GROUP_SIZE)
    windowed = with_count_windows(load_device_readings(spark, data_dir), lowest=windows)
    return windowed.where(windows.ends_here()).selectExpr(
        "sensor_id",
        f"reading_no DIV {windows.size} AS group_no",
        "lowest_first_seq AS first_seq",
        "seq AS last_seq",
        "lowest AS min_temperature",
    )


SLIDING_SUMS_SQL = f"""
WITH {sql.READINGS}
SELECT sensor_id, row_number() OVER by_arrival AS reading_no, seq,
    count(*) OVER (by_arrival ROWS 9 PRECEDING) AS n,
    round(sum(temperature) OVER (by_arrival ROWS 9 PRECEDING), 6) AS temperature_sum
FROM readings WINDOW {sql.BY_ARRIVAL} QUALIFY reading_no % 2 = 0
"""


def count_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sensor's last ten temperatures every two readings."""
    windows = CountWindows.rounded_sum(
        defaults.COUNT_WINDOW_SIZE, defaults.COUNT_WINDOW_SLIDE
    )
    windowed = with_count_windows(
        load_device_readings(spark, data_dir), temperature_sum=windows
    )
    return windowed.where(windows.ends_here()).selectExpr(
        "sensor_id",
        "reading_no",
        "seq",
        f"least(reading_no, {windows.size}) AS n",
        "temperature_sum",
    )


LINE_WINDOWS_SQL = f"""
WITH {sql.LINE_READINGS},
timed AS (SELECT *, {sql.ARRIVAL_MS} AS at_ms FROM line_readings),
slid AS (SELECT *, at_ms // 3000 * 3000 - unnest([0, 3000]) AS start_ms FROM timed),
counted AS (
    SELECT sensor_id, row_number() OVER by_arrival AS line_no,
        min(temperature) OVER (by_arrival ROWS 4 PRECEDING) AS lowest,
        sum(temperature) OVER (by_arrival ROWS 9 PRECEDING) AS total
    FROM line_readings WINDOW {sql.BY_ARRIVAL})
SELECT 'tumbling' AS kind, sensor_id, at_ms // 5000 * 5000 AS window_id,
    min(temperature) AS temperature, arg_max(ts, seq) AS last_ts
FROM timed GROUP BY ALL
UNION ALL
SELECT 'sliding', sensor_id, start_ms, min(temperature), NULL
FROM slid WHERE at_ms < start_ms + 5000 GROUP BY sensor_id, start_ms
UNION ALL
SELECT 'count_tumbling', sensor_id, line_no, lowest, NULL FROM counted WHERE line_no % 5 = 0
UNION ALL
SELECT 'count_sliding', sensor_id, line_no, round(total, 6), NULL FROM counted WHERE line_no % 2 = 0
"""


def sensor_window_outputs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor line stream over two arrival-time and two count windows, by ``kind``."""
    return replay(read_table(spark, data_dir, "sensor_lines"), jobs.window_sensor_lines)


def wall_clock_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per processing-time window, labelled by ``kind``."""
    return replay(
        read_table(spark, data_dir, "sensor_lines"), jobs.window_by_wall_clock
    )


PROBE_TUMBLING_SQL = f"""
WITH {sql.PROBE_READINGS}
SELECT probe_id, ts_ms // 2000 * 2000 AS start_ms, {_PROBE_AGGREGATES_SQL} FROM probe_readings GROUP BY ALL
"""


def probe_tumbling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each probe's readings over two-second tumbling event-time windows."""
    readings = parse_valid_lines(read_table(spark, data_dir, "probe_lines"), PROBE_LINE)
    return aggregate_probe_windows(readings, TimeWindows(defaults.PROBE_WINDOW_MS))


PROBE_SLIDING_SQL = f"""
WITH {sql.PROBE_READINGS},
placed AS (SELECT *, ts_ms // 2000 * 2000 - unnest([0, 2000, 4000]) AS start_ms FROM probe_readings)
SELECT probe_id, start_ms, {_PROBE_AGGREGATES_SQL} FROM placed WHERE ts_ms < start_ms + 5000 GROUP BY ALL
"""


def probe_sliding_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each probe's readings over five-second windows with a two-second slide."""
    return replay(read_table(spark, data_dir, "probe_lines"), jobs.reduce_probe_windows)


PROBE_SESSIONS_SQL = f"""
WITH {sql.PROBE_READINGS},
stepped AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY probe_id ORDER BY ts_ms) AS step
    FROM probe_readings),
numbered AS (
    SELECT *, sum(if(step > 500, 1, 0)) OVER (PARTITION BY probe_id ORDER BY ts_ms) AS session
    FROM stepped)
SELECT probe_id, min(ts_ms) AS start_ms, max(ts_ms) + 500 AS end_ms, {_PROBE_AGGREGATES_SQL}
FROM numbered GROUP BY probe_id, session
"""


def probe_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each probe's readings over session windows with a 500 ms inactivity gap."""
    job = partial(jobs.reduce_probe_sessions, lateness_ms=UNBOUNDED_PROBE_LATENESS_MS)
    return replay(read_table(spark, data_dir, "probe_lines"), job, closing=True)


SENSOR_SESSIONS_SQL = f"""
WITH {sql.READINGS},
stepped AS (SELECT *, ts_ms - lag(ts_ms) OVER by_time AS step FROM readings WINDOW {sql.BY_TIME}),
numbered AS (
    SELECT *, sum(if(step > 10000, 1, 0)) OVER by_time AS session
    FROM stepped WINDOW {sql.BY_TIME})
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) + 10000 AS end_ms, count(*) AS n,
    min(temperature) AS min_temperature, count(DISTINCT {sql.to_utc_date(sql.ARRIVAL_MS)}) AS n_loads
FROM numbered GROUP BY sensor_id, session
"""


def session_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sensor sessions incrementally, loading readings one arrival date at a time."""
    source = table_path(data_dir, "sensor_readings")
    output = new_scratch_dir(spark, "sessions")
    sessions = jobs.backfill_sessions(spark, source, output)
    return sessions.selectExpr(
        "* EXCEPT (arrival_days)", "bigint(size(arrival_days)) AS n_loads"
    )


ROLLED_UP_MINIMA_SQL = f"""
WITH {sql.READINGS},
base AS (
    SELECT sensor_id, {sql.floor_to_interval("ts_ms", 5_000)} AS base_ms, count(*) AS n,
        min(temperature) AS low
    FROM readings GROUP BY ALL),
placed AS (
    SELECT *, unnest(['minute', 'hour']) AS grain,
        unnest([{sql.floor_to_interval("base_ms", 60_000)}, {sql.floor_to_interval("base_ms", 3_600_000)}]) AS start_ms
    FROM base)
SELECT grain, sensor_id, start_ms, sum(n)::BIGINT AS n, count(*) AS n_windows,
    min(low) AS min_temperature, max(low) AS highest_min
FROM placed GROUP BY ALL
"""


def window_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sensor's five-second minima to minute and hour windows."""
    return replay_readings(
        read_table(spark, data_dir, "sensor_readings"), jobs.roll_up_windows
    )
