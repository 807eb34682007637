"""Streaming and backfill queries for rising-temperature and no-data alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatline.defaults import ALERT_INTERVAL_MS, HIGH_TEMPERATURE, WINDOW_MS
from heatline.jobs import alerts as jobs
from heatline.operators.backtests import backtest_rising_rule
from heatline.operators.reports import count_daily_alerts
from heatline.operators.rising import find_streak_alerts, with_turn
from heatline.operators.silence import count_daily_reminders, outage_groups, silences
from heatline.plans import shared_sql as sql
from heatline.sources.tables import read_table, load_device_readings
from heatline.streaming.replay import replay, replay_readings, replay_topic

BACKTEST_INTERVALS_MS = (30_000, 60_000, 120_000, 300_000)
BACKTEST_HORIZON_MS = 600_000

# Applies the streak rule to a ``readings`` table to produce ``alerts``.
_STREAK_ALERTS_CTE = f"""
compared AS (
    SELECT *, lag(temperature, 1, 0) OVER by_time AS previous FROM readings WINDOW {sql.BY_TIME}),
numbered AS (
    SELECT *, sum(if(temperature < previous, 1, 0)) OVER by_time AS streak
    FROM compared WINDOW {sql.BY_TIME}),
dated AS (
    SELECT *, min(ts_ms) FILTER (temperature > previous) OVER (PARTITION BY sensor_id, streak)
        AS rise_ms
    FROM numbered),
streaks AS (
    SELECT sensor_id, rise_ms, rise_ms + 120000 AS alert_ms,
        arg_min(temperature, (ts_ms, seq)) FILTER (temperature > previous) AS rise_temperature,
        arg_max(temperature, (ts_ms, seq)) FILTER (ts_ms <= rise_ms + 120000) AS alert_temperature,
        lead(min(ts_ms)) OVER (PARTITION BY sensor_id ORDER BY streak) AS fall_ms
    FROM dated GROUP BY sensor_id, streak, rise_ms),
alerts AS (
    SELECT * EXCLUDE (fall_ms) FROM streaks
    WHERE rise_ms IS NOT NULL AND (fall_ms IS NULL OR fall_ms > alert_ms))"""

_SILENCES_CTE = f"""
silences AS (
    SELECT sensor_id, ts_ms AS last_ms, temperature AS last_temperature,
        ts_ms + 120000 AS alert_ms, lead(ts_ms) OVER by_time AS resumed_ms
    FROM readings WINDOW {sql.BY_TIME} QUALIFY resumed_ms IS NULL OR resumed_ms > alert_ms)"""

RISING_MESSAGES_SQL = f"""
WITH {sql.LINE_READINGS},
readings AS (
    SELECT *, try(ts * 1000) AS ts_ms FROM line_readings WHERE ts >= 0 AND ts < 10000000000),
{_STREAK_ALERTS_CTE}
SELECT sensor_id, rise_ms // 1000 AS rise_ts, alert_ms // 1000 AS alert_ts,
    'currentTime: ' || strftime(epoch_ms(alert_ms), '%Y-%m-%d %H:%M:%S') || ', Sensor id: '
        || sensor_id || ', continue increase time: 120000.' AS message
FROM alerts
"""


def rising_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor lines and alert when a temperature rise has no drop within two minutes.

    Allowed lateness is unbounded, so no readings are considered late.
    """
    job = partial(jobs.alert_on_rising_streaks, lateness_ms=None)
    return replay(read_table(spark, data_dir, "sensor_lines"), job, closing=True)


TIMELY_STREAK_ALERTS_SQL = f"""
WITH {sql.LINE_READINGS},
readings AS (
    SELECT *, try(ts * 1000) AS ts_ms FROM line_readings WHERE ts >= 0 AND ts < 10000000000
    QUALIFY coalesce(ts + 60 >= max(least(ts, {sql.ARRIVAL_MS} // 1000)) OVER (
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
{_STREAK_ALERTS_CTE}
SELECT sensor_id, rise_ms // 1000 AS rise_ts, alert_ms // 1000 AS alert_ts FROM alerts
"""


def rising_alert_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit rising-temperature alerts as the line stream runs, allowing one minute of lateness."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return replay(lines, jobs.alert_on_rising_streaks, closing=True).drop("message")


STREAK_ALERTS_SQL = f"WITH {sql.READINGS}, {_STREAK_ALERTS_CTE} SELECT * FROM alerts"


def rising_streak_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all rising-temperature alerts, with each streak's start and alert temperatures."""
    return find_streak_alerts(
        with_turn(load_device_readings(spark, data_dir)), ALERT_INTERVAL_MS
    )


ALERT_OUTCOMES_SQL = f"""
WITH {sql.READINGS}, {_STREAK_ALERTS_CTE},
intervals AS (SELECT unnest([30000, 60000, 120000, 300000])::BIGINT AS interval_ms),
overheats AS (SELECT sensor_id, seq, ts_ms FROM compared WHERE temperature > 30 AND previous <= 30),
raised AS (
    SELECT interval_ms, sensor_id, rise_ms + interval_ms AS due_ms FROM streaks, intervals
    WHERE rise_ms IS NOT NULL AND (fall_ms IS NULL OR fall_ms > due_ms)),
matches AS (
    SELECT * FROM raised JOIN overheats USING (sensor_id)
    WHERE ts_ms - due_ms BETWEEN 0 AND 600000),
leads AS (SELECT interval_ms, min(ts_ms - due_ms) AS lead_ms FROM matches GROUP BY interval_ms, seq)
SELECT interval_ms,
    (SELECT count(*) FROM raised WHERE interval_ms = i.interval_ms) AS n_alerts,
    (SELECT count(DISTINCT (sensor_id, due_ms)) FROM matches WHERE interval_ms = i.interval_ms)
        AS n_confirmed,
    (SELECT count(*) FROM overheats) AS n_overheats,
    (SELECT count(*) FROM leads WHERE interval_ms = i.interval_ms) AS n_warned,
    (SELECT avg(lead_ms) FROM leads WHERE interval_ms = i.interval_ms) AS mean_lead_ms
FROM intervals i
"""


def rising_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well rising-temperature alerts predict overheating at four alert intervals."""
    readings = load_device_readings(spark, data_dir)
    return backtest_rising_rule(
        readings, BACKTEST_INTERVALS_MS, HIGH_TEMPERATURE, BACKTEST_HORIZON_MS
    )


def rise_timer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timers that fire when each rise sets one and a drop cancels only the latest."""
    job = partial(jobs.alert_on_rise_timers, lateness_ms=None)
    return replay_readings(
        read_table(spark, data_dir, "sensor_readings"), job, closing=True
    )


TOPIC_SILENCES_SQL = f"""
WITH {sql.MESSAGE_READINGS},
waits AS (
    SELECT *, epoch_us(appended_at) // 1000 + 120000 AS alert_ms,
        coalesce(
            lead(appended_at) OVER (
                PARTITION BY sensor_id ORDER BY appended_at, msg_partition, msg_offset),
            (SELECT max(appended_at) FROM sensor_topic)) AS ended_at
    FROM message_readings)
SELECT sensor_id, alert_ms, ts_ms AS last_ts, temperature AS last_temperature,
    'No data from sensor ' || sensor_id || ' for 120000 ms.' AS message
FROM waits WHERE epoch_us(ended_at) // 1000 > alert_ms
"""


def silence_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topic and alert on sensors that send no data for two minutes."""
    return replay_topic(
        read_table(spark, data_dir, "sensor_topic"), jobs.alert_on_silence
    )


SILENCES_SQL = f"WITH {sql.READINGS}, {_SILENCES_CTE} SELECT * FROM silences"


def silence_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every gap longer than two minutes in each sensor's event-time history."""
    return silences(load_device_readings(spark, data_dir), ALERT_INTERVAL_MS)


DAILY_REMINDERS_SQL = f"""
WITH {sql.READINGS},
arrivals AS (SELECT sensor_id, {sql.ARRIVAL_MS} AS at_ms FROM readings),
waits AS (
    SELECT *, coalesce(lead(at_ms) OVER (PARTITION BY sensor_id ORDER BY at_ms), max(at_ms) OVER ())
        AS end_ms
    FROM arrivals),
alerts AS (SELECT sensor_id, unnest(range(at_ms + 120000, end_ms, 120000)) AS due_ms FROM waits)
SELECT sensor_id, {sql.to_utc_date("due_ms")} AS alert_date, count(*) AS n_alerts,
    min(due_ms) AS first_alert_ms, max(due_ms) AS last_alert_ms
FROM alerts GROUP BY ALL
"""


def silence_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count no-data alerts per sensor and day, repeating the alert every two minutes of a gap."""
    return count_daily_reminders(
        load_device_readings(spark, data_dir), ALERT_INTERVAL_MS
    )


DAILY_ALERTS_SQL = f"""
WITH {sql.READINGS}, {_STREAK_ALERTS_CTE}, {_SILENCES_CTE},
due AS (
    SELECT sensor_id, alert_ms, true AS is_rising FROM alerts
    UNION ALL SELECT sensor_id, alert_ms, false FROM silences)
SELECT sensor_id, {sql.to_utc_date("alert_ms")} AS alert_date, count(*) FILTER (is_rising) AS n_rising,
    count(*) FILTER (NOT is_rising) AS n_silence, min(alert_ms) AS first_alert_ms
FROM due GROUP BY ALL
"""


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising-temperature and no-data alerts per sensor and day."""
    return count_daily_alerts(load_device_readings(spark, data_dir), ALERT_INTERVAL_MS)


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors that stop and resume reporting together, so a shared outage is one incident."""
    return outage_groups(
        load_device_readings(spark, data_dir), ALERT_INTERVAL_MS, WINDOW_MS
    )
