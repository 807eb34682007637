"""Filtering, routing and rolling aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.defaults import FREEZING_TEMPERATURE, HIGH_TEMPERATURE, SENSOR_PREFIX
from heatline.jobs import transforms as jobs
from heatline.operators.mixed import select_integer_items
from heatline.operators.rolling import with_rolling_minimum
from heatline.operators.routing import (
    has_prefix,
    filter_by_lane_parity,
    merge_high_and_low,
    route_to_subscribers,
    with_tag,
    with_tags,
)
from heatline.operators.smoothing import smooth_temperatures
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.tables import read_table, load_device_readings, table_path
from heatline.streaming.replay import replay_readings

SMOOTHING_WEIGHT = 0.2
SUBSCRIPTIONS = {"climate": ["high", "freezing"], "on_call": ["high", "watched"]}

TRANSFORMED_LINES_SQL = f"""
WITH {sql.LINE_READINGS}
SELECT seq, sensor_id, ts, temperature,
    min(temperature) OVER by_arrival AS min_temperature,
    arg_min(ts, (temperature, seq)) OVER by_arrival AS min_ts,
    try_cast(ts::HUGEINT + (row_number() OVER by_arrival > 1)::INTEGER AS BIGINT) AS reduced_ts,
    {sql.TAG} AS tag, starts_with(sensor_id, 'sensor_1') AS has_prefix
FROM line_readings WINDOW {sql.BY_ARRIVAL}
"""


def sensor_transform_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sensor line with its rolling minimum, reduction, tag and prefix flag."""
    source = table_path(data_dir, "sensor_lines")
    output = new_scratch_dir(spark, "transforms")
    return jobs.transform_sensor_lines(spark, source, output).drop("min_seq")


PREFIXED_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT seq, sensor_id, temperature FROM readings WHERE starts_with(sensor_id, 'sensor_1')
"""


def sensor_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and temperature of readings whose sensor ID starts with ``SENSOR_PREFIX``."""
    readings = load_device_readings(spark, data_dir)
    return readings.where(has_prefix(SENSOR_PREFIX)).select(
        "seq", "sensor_id", "temperature"
    )


MERGED_BRANCHES_SQL = f"""
WITH {sql.READINGS} SELECT sensor_id, temperature, {sql.TAG} AS tag FROM readings
"""


def high_low_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge high-temperature warnings and low readings into one feed of ID, temperature and tag."""
    return merge_high_and_low(with_tag(load_device_readings(spark, data_dir)))


TAG_SELECTIONS_SQL = f"""
WITH {sql.READINGS}
SELECT unnest([{sql.TAG}, 'both']) AS selection, seq, sensor_id, ts_ms, temperature,
    {sql.TAG} AS tag
FROM readings
"""


def high_low_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings routed to the ``high``, ``low`` and ``both`` subscribers."""
    return replay_readings(
        read_table(spark, data_dir, "sensor_readings"), jobs.split_high_and_low
    )


SUBSCRIBED_READINGS_SQL = f"""
WITH {sql.READINGS},
tagged AS (
    SELECT seq, sensor_id, temperature, concat_ws(',',
        if(temperature > 30, 'high', NULL), if(temperature <= 0, 'freezing', NULL),
        if(starts_with(sensor_id, 'sensor_1'), 'watched', NULL)) AS tags
    FROM readings)
SELECT 'climate' AS subscriber, * FROM tagged WHERE temperature > 30 OR temperature <= 0
UNION ALL
SELECT 'on_call', * FROM tagged WHERE temperature > 30 OR starts_with(sensor_id, 'sensor_1')
"""


def multi_tag_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading once to every matching subscriber, even if several of its tags match."""
    conditions = {
        "high": F.col("temperature") > HIGH_TEMPERATURE,
        "freezing": F.col("temperature") <= FREEZING_TEMPERATURE,
        "watched": has_prefix(SENSOR_PREFIX),
    }
    tagged = with_tags(load_device_readings(spark, data_dir), conditions)
    return route_to_subscribers(tagged, SUBSCRIPTIONS).selectExpr(
        "subscriber", "seq", "sensor_id", "temperature", "array_join(tags, ',') AS tags"
    )


PARITY_LANES_SQL = r"""
WITH numbers AS (
    SELECT seq, abs(seq % 2)::INTEGER AS lane, try_cast(trim(item_json, e' \t\r\n') AS BIGINT) AS x
    FROM mixed_values WHERE regexp_full_match(item_json, '[ \t\r\n]*-?(0|[1-9][0-9]*)[ \t\r\n]*'))
SELECT * FROM numbers WHERE x % 2 = lane
"""


def parity_lane_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integers in the mixed-type feed whose parity matches their round-robin lane."""
    return filter_by_lane_parity(
        select_integer_items(read_table(spark, data_dir, "mixed_values"))
    )


RUNNING_MIN_SQL = f"""
WITH {sql.READINGS}
SELECT seq, sensor_id,
    arg_min(seq, (temperature, seq)) OVER by_arrival AS min_seq,
    arg_min(ts_ms, (temperature, seq)) OVER by_arrival AS min_ts_ms,
    min(temperature) OVER by_arrival AS min_temperature
FROM readings WINDOW {sql.BY_ARRIVAL}
"""


def rolling_min_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's minimum-temperature record as of each reading."""
    running_minima = with_rolling_minimum(load_device_readings(spark, data_dir))
    return running_minima.select(
        "seq", "sensor_id", "min_seq", "min_ts_ms", "min_temperature"
    )


RUNNING_RECORDS_SQL = f"""
WITH {sql.READINGS}
SELECT seq, sensor_id,
    try_cast(ts_ms::HUGEINT + (row_number() OVER by_arrival > 1)::INTEGER AS BIGINT) AS reduced_ms,
    min(temperature) OVER by_arrival AS min_temperature
FROM readings WINDOW {sql.BY_ARRIVAL}
"""


def rolling_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running aggregate after every reading in the stream."""
    records = replay_readings(
        read_table(spark, data_dir, "sensor_readings"), jobs.reduce_readings
    )
    return records.drop("min_seq", "min_ts_ms")


def rolling_min_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's minimum-temperature record emitted by the stream after each reading."""
    records = replay_readings(
        read_table(spark, data_dir, "sensor_readings"), jobs.reduce_readings
    )
    return records.drop("reduced_ms")


THRESHOLD_CROSSINGS_SQL = f"""
WITH {sql.READINGS}
SELECT seq, sensor_id, ts_ms, temperature, {sql.TAG} AS tag,
    lag(temperature) OVER by_arrival AS previous_temperature
FROM readings WINDOW {sql.BY_ARRIVAL}
QUALIFY (temperature > 30) <> (previous_temperature > 30)
"""


def threshold_crossing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that cross the high-temperature threshold in either direction."""
    return replay_readings(
        read_table(spark, data_dir, "sensor_readings"), jobs.report_crossings
    )


DEDUPLICATED_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT sensor_id, ts_ms, min(seq) AS seq, arg_min(temperature, seq) AS temperature
FROM readings GROUP BY ALL
"""


def resent_reading_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first arrival no matter how late a duplicate arrives."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return replay_readings(readings, jobs.drop_resent_readings)


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's exponentially smoothed temperature after every reading."""
    return smooth_temperatures(load_device_readings(spark, data_dir), SMOOTHING_WEIGHT)
