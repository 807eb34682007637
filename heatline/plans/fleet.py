"""Reports and approximate statistics for the sensor fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.defaults import ALERT_INTERVAL_MS, HIGH_TEMPERATURE
from heatline.functions.clock import HOUR_MS, MINUTE_MS, arrival_ms, utc_date
from heatline.jobs.reports import estimate_active_sensors
from heatline.operators.curves import compute_heat_exposure, resample
from heatline.operators.quantiles import (
    estimate_quantiles,
    estimate_quantiles_low_cardinality,
)
from heatline.operators.reports import (
    clock_offsets,
    find_overheat_episodes,
    rank_hottest_sensors,
    compute_sensor_health,
)
from heatline.operators.sessions import fit_session_trends
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.tables import read_table, load_device_readings, table_path

HOTTEST_PER_HOUR = 10
CLOCK_TOLERANCE_SECONDS = 60

HIGH_EPISODES_SQL = f"""
WITH {sql.READINGS},
marked AS (
    SELECT *, coalesce(
        lag(temperature) OVER by_time <= 30 OR ts_ms - lag(ts_ms) OVER by_time > 120000, true)
        AS opens
    FROM readings WINDOW {sql.BY_TIME}),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER by_time AS episode FROM marked WINDOW {sql.BY_TIME})
SELECT sensor_id, arg_min(seq, (ts_ms, seq)) AS first_seq, min(ts_ms) AS start_ms,
    max(ts_ms) AS last_ms, count(*) AS n, max(temperature) AS peak_temperature,
    arg_min(ts_ms, (-temperature, ts_ms)) AS peak_ms
FROM numbered WHERE temperature > 30 GROUP BY sensor_id, episode
"""


def high_temperature_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's runs of consecutive high readings, with their length and peak."""
    return find_overheat_episodes(
        load_device_readings(spark, data_dir), HIGH_TEMPERATURE, ALERT_INTERVAL_MS
    )


SENSOR_HEALTH_SQL = f"""
WITH {sql.READINGS},
compared AS (
    SELECT *, ts_ms - lag(ts_ms) OVER by_time AS step, max(ts_ms) OVER by_arrival AS front
    FROM readings WINDOW {sql.BY_TIME}, {sql.BY_ARRIVAL})
SELECT feed.sensor_id, count(*) AS n_rows, count(*) - count(c.seq) AS n_incomplete,
    count(*) FILTER (c.temperature > 30) AS n_high, count(*) FILTER (step = 0) AS n_resent,
    count(*) FILTER (c.ts_ms < front) AS n_out_of_order,
    count(*) FILTER (step > 120000) AS n_silences,
    coalesce(sum(step) FILTER (step <= 120000), 0)::BIGINT AS active_ms
FROM sensor_readings AS feed LEFT JOIN compared AS c ON c.seq = feed.seq
WHERE feed.sensor_id IS NOT NULL GROUP BY feed.sensor_id
"""


def sensor_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's data gaps and incomplete, duplicate, out-of-order and high readings."""
    feed = read_table(spark, data_dir, "sensor_readings")
    return compute_sensor_health(feed, HIGH_TEMPERATURE, ALERT_INTERVAL_MS)


HOTTEST_SENSORS_SQL = f"""
WITH {sql.READINGS},
peaks AS (
    SELECT {sql.floor_to_interval("ts_ms", HOUR_MS)} AS start_ms, sensor_id,
        max(temperature) AS max_temperature, count(*) AS n_high
    FROM readings WHERE temperature > 30 GROUP BY ALL)
SELECT start_ms,
    (row_number() OVER (
        PARTITION BY start_ms ORDER BY max_temperature DESC, n_high DESC, sensor_id
    ))::INTEGER AS place,
    sensor_id, max_temperature, n_high
FROM peaks QUALIFY place <= {HOTTEST_PER_HOUR}
"""


def hottest_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors per hour by peak temperature, among those above the threshold."""
    readings = load_device_readings(spark, data_dir)
    return rank_hottest_sensors(readings, HIGH_TEMPERATURE, HOUR_MS, HOTTEST_PER_HOUR)


SPELL_TRENDS_SQL = f"""
WITH {sql.READINGS},
stepped AS (SELECT *, ts_ms - lag(ts_ms) OVER by_time AS step FROM readings WINDOW {sql.BY_TIME}),
placed AS (
    SELECT *, max(ts_ms) FILTER (step IS NULL OR step > 120000) OVER by_time AS start_ms,
        (ts_ms - start_ms) / 60000 AS minutes
    FROM stepped WINDOW {sql.BY_TIME})
SELECT sensor_id, start_ms, count(*) AS n,
    if(max(minutes) > 0, regr_slope(temperature, minutes), NULL) AS slope,
    if(max(minutes) > 0, regr_intercept(temperature, minutes), NULL) AS intercept
FROM placed GROUP BY sensor_id, start_ms
"""


def temperature_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each sensor session to estimate its heating or cooling rate."""
    return fit_session_trends(load_device_readings(spark, data_dir), ALERT_INTERVAL_MS)


HEAT_EXPOSURE_SQL = f"""
WITH {sql.READINGS},
spans AS (
    SELECT *, least(lead(ts_ms) OVER by_time, ts_ms + 120000) AS until_ms
    FROM readings WINDOW {sql.BY_TIME}),
placed AS (SELECT *, {sql.floor_to_interval("ts_ms", HOUR_MS)} + unnest([0, 3600000]) AS start_ms FROM spans),
pieces AS (
    SELECT *, least(until_ms, start_ms + 3600000) - greatest(ts_ms, start_ms) AS held FROM placed)
SELECT sensor_id, start_ms, sum(held)::BIGINT AS covered_ms,
    weighted_avg(temperature, held) AS mean_temperature,
    sum(if(temperature > 30, held, 0))::BIGINT AS high_ms,
    sum(if(temperature > 30, (temperature - 30) * held / 60000, 0)) AS degree_minutes
FROM pieces WHERE held > 0 GROUP BY sensor_id, start_ms
"""


def heat_exposure_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean temperature and heat exposure per sensor and hour.

    Exposure is reported as time and degree-minutes above the threshold.
    """
    readings = load_device_readings(spark, data_dir)
    return compute_heat_exposure(readings, HIGH_TEMPERATURE, HOUR_MS, ALERT_INTERVAL_MS)


MINUTE_GRID_SQL = f"""
WITH {sql.READINGS},
points AS (SELECT sensor_id, ts_ms, arg_max(temperature, seq) AS value FROM readings GROUP BY ALL),
grid AS (
    SELECT DISTINCT sensor_id,
        {sql.floor_to_interval("ts_ms", MINUTE_MS)} + unnest([0, 60000, 120000]) AS at_ms
    FROM points)
SELECT grid.sensor_id, at_ms,
    if(a.ts_ms = b.ts_ms, a.value,
        (a.value * (b.ts_ms - at_ms) + b.value * (at_ms - a.ts_ms)) / (b.ts_ms - a.ts_ms))
        AS temperature
FROM grid
ASOF JOIN points AS a ON a.sensor_id = grid.sensor_id AND at_ms >= a.ts_ms
ASOF JOIN points AS b ON b.sensor_id = grid.sensor_id AND at_ms <= b.ts_ms
WHERE b.ts_ms - a.ts_ms <= 120000
"""


def resampled_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's active periods to a one-minute grid to align the time series."""
    return resample(load_device_readings(spark, data_dir), MINUTE_MS, ALERT_INTERVAL_MS)


CLOCK_OFFSETS_SQL = f"""
WITH {sql.READINGS},
compared AS (SELECT *, floor(ts_ms / 1000) - floor({sql.ARRIVAL_MS} / 1000) AS ahead FROM readings)
SELECT sensor_id, median(ahead) AS offset_seconds, count(*) FILTER (ahead > 60) AS n_ahead,
    count(*) FILTER (ahead < -365 * 86400) AS n_reset,
    CASE WHEN offset_seconds < -365 * 86400 THEN 'reset' WHEN offset_seconds < -60 THEN 'slow'
         WHEN offset_seconds > 60 THEN 'fast' WHEN n_ahead > 0 OR n_reset > 0 THEN 'erratic'
         ELSE 'ok' END AS verdict
FROM compared GROUP BY sensor_id
"""


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's clock offset and flag those beyond a one-minute watermark delay."""
    return clock_offsets(load_device_readings(spark, data_dir), CLOCK_TOLERANCE_SECONDS)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors reporting per hour and per day."""
    source = table_path(data_dir, "sensor_readings")
    return estimate_active_sensors(
        spark, source, new_scratch_dir(spark, "hourly-sketches")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's p05, p50 and p95 temperature with at most 1% rank error."""
    return estimate_quantiles(
        load_device_readings(spark, data_dir),
        key=F.col("sensor_id"),
        value=F.col("temperature"),
        quantiles={"p05": 0.05, "p50": 0.5, "p95": 0.95},
        rank_error=0.01,
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival-delay quantiles to help choose a watermark delay."""
    return estimate_quantiles_low_cardinality(
        read_table(spark, data_dir, "sensor_readings").where("ts_ms IS NOT NULL"),
        key=utc_date(arrival_ms()).alias("arrival_date"),
        value=F.try_subtract(arrival_ms(), "ts_ms"),
        quantiles={"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        rank_error=0.001,
    )
