"""Queries that run the keyed operators with a custom table, reduction or timer handler."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatline.defaults import ALERT_INTERVAL_MS
from heatline.functions.clock import HOUR_MS
from heatline.jobs import custom as jobs
from heatline.operators.reductions import MAX_JUMP
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.tables import read_table, table_path
from heatline.streaming.replay import replay, replay_readings
from heatline.streaming.timers import PresenceHandler

USER_EVENT_MEASURES_SQL = """
WITH timed AS (
    SELECT user_id, event_id, value, (epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) // 1000 ms
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ms, event_id, value) AS event_no
    FROM timed),
stepped AS (
    SELECT *, lag(value, 1, 0) OVER w AS previous, ms - lag(ms) OVER w AS step
    FROM numbered WINDOW w AS (PARTITION BY user_id ORDER BY event_no)),
streaks AS (
    SELECT *, count(*) FILTER (value < previous) OVER w AS streak,
        min(ms) FILTER (value < previous)
            OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS fall_ms
    FROM stepped WINDOW w AS (PARTITION BY user_id ORDER BY event_no))
SELECT user_id, event_no, event_id, min(value) OVER w AS min_value,
    arg_min(event_id, (value, event_no)) OVER w AS min_event_id,
    if(event_no % 4 = 0, min(value) OVER (w ROWS 3 PRECEDING), NULL) AS group_min,
    if(event_no % 3 = 0, round(sum(value) OVER (w ROWS 5 PRECEDING), 6), NULL) AS sliding_sum,
    1 + count(*) FILTER (step > 21600000) OVER w AS session_no,
    if(event_no = min(event_no) FILTER (value > previous) OVER (PARTITION BY user_id, streak)
        AND coalesce(fall_ms > ms + 3600000, true), ms + 3600000, NULL) AS alert_ms
FROM streaks WINDOW w AS (PARTITION BY user_id ORDER BY event_no)
"""


def own_table_keyed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user event with its running minimum, count windows, session and rising alert."""
    return jobs.analyse_keyed_table(
        spark,
        table_path(data_dir, "events"),
        new_scratch_dir(spark, "user-events"),
        key="user_id",
        order="event_id",
        time="ts",
        value="value",
        group_size=4,
        window_size=6,
        window_slide=3,
        gap_ms=6 * HOUR_MS,
        interval_ms=HOUR_MS,
    )


LARGEST_JUMPS_SQL = f"""
WITH {sql.READINGS},
numbered AS (SELECT *, row_number() OVER by_arrival AS place FROM readings WINDOW {sql.BY_ARRIVAL}),
grouped AS (
    SELECT *, unnest(['key', 'time', 'count']) AS scope,
        unnest([0, {sql.floor_to_interval("ts_ms", 5_000)}, (place + 4) // 5]) AS window_id
    FROM numbered),
stepped AS (
    SELECT *, abs(temperature - lag(temperature) OVER (
        PARTITION BY scope, sensor_id, window_id ORDER BY seq)) AS jump
    FROM grouped)
SELECT scope, sensor_id, window_id, count(*) AS n, arg_min(temperature, seq) AS first_temperature,
    arg_max(temperature, seq) AS last_temperature, coalesce(max(jump), 0) AS largest_jump
FROM stepped GROUP BY scope, sensor_id, window_id HAVING scope <> 'count' OR n = 5
"""


def custom_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest absolute temperature change between a sensor's consecutive readings.

    Results are reported overall, per five-second window and per five-reading count window.
    """
    job = partial(jobs.reduce_stream, reduction=MAX_JUMP)
    return replay_readings(read_table(spark, data_dir, "sensor_readings"), job)


PRESENCE_CHANGES_SQL = f"""
WITH {sql.READINGS},
timed AS (SELECT *, {sql.ARRIVAL_MS} AS ms FROM readings),
placed AS (
    SELECT *, row_number() OVER w AS n_readings, lag(ms) OVER w AS before_ms,
        coalesce(lead(ms) OVER w, max(ms) OVER ()) AS after_ms
    FROM timed WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq))
SELECT sensor_id, ms AS change_ms, 'online' AS status, n_readings, temperature AS last_temperature
FROM placed WHERE before_ms IS NULL OR ms > before_ms + 120000
UNION ALL
SELECT sensor_id, ms + 120000, 'offline', n_readings, temperature
FROM placed WHERE after_ms > ms + 120000
"""


def custom_timer_handler_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's online/offline transitions, using a two-minute inactivity timeout."""
    job = partial(jobs.run_timer_handler, handler=PresenceHandler(ALERT_INTERVAL_MS))
    return replay(
        read_table(spark, data_dir, "sensor_readings"), job, order="arrived_at"
    )
