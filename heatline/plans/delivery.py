"""Queries over sink contents: output logs, document indexes and keyed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.jobs import delivery as jobs
from heatline.jobs.reports import write_daily_snapshots
from heatline.operators.keyed import (
    compute_upserts_per_file,
    get_latest_readings,
    reconcile,
)
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.lines import SENSOR_LINE, parse_valid_lines
from heatline.sources.tables import read_table, load_device_readings, table_path
from heatline.streaming.drills import FailingSink, make_failure_hook
from heatline.streaming.replay import replay, replay_readings, replay_topic

_MESSAGE_POSITION_SQL = "(appended_at, msg_partition, msg_offset)"

RELAYED_RECORDS_SQL = f"""
WITH {sql.MESSAGE_READINGS}
SELECT msg_partition, msg_offset,
    'SensorReading(' || sensor_id || ',' || ts_ms || ',' || {sql.TEMPERATURE_TEXT} || ')'
        AS record_text
FROM message_readings
"""


def topic_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the sensor topic's messages and return the resulting text records."""
    log = replay_topic(read_table(spark, data_dir, "sensor_topic"), jobs.relay_topic)
    return log.drop("sensor_id")


LAST_VALUES_SQL = f"""
WITH {sql.MESSAGE_READINGS}
SELECT sensor_id, arg_max({sql.TEMPERATURE_TEXT}, {_MESSAGE_POSITION_SQL}) AS temperature_text
FROM message_readings GROUP BY ALL
"""


def last_value_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's most recently received temperature from the key-value store."""
    store = replay_topic(
        read_table(spark, data_dir, "sensor_topic"), jobs.keep_last_values
    )
    return store.select("sensor_id", "temperature_text")


INDEXED_DOCUMENTS_SQL = f"""
WITH {sql.LINE_READINGS}
SELECT sensor_id, ts::VARCHAR AS ts_text, {sql.TEMPERATURE_TEXT} AS temp_text FROM line_readings
"""


def document_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sensor lines as JSON documents and return the document fields."""
    source = table_path(data_dir, "sensor_lines")
    output = new_scratch_dir(spark, "index")
    return jobs.index_sensor_lines(spark, source, output).toDF(
        "sensor_id", "ts_text", "temp_text"
    )


UPSERTED_TABLE_SQL = f"""
WITH {sql.LINE_READINGS},
written AS (SELECT sensor_id, arg_max(temperature, seq) AS latest FROM line_readings GROUP BY ALL)
SELECT sensor_id, coalesce(latest, temperature) AS temperature,
    CASE WHEN sensor_state.sensor_id IS NULL THEN 'inserted'
         WHEN latest IS NULL THEN 'untouched' ELSE 'updated' END AS change_kind
FROM sensor_state FULL JOIN written USING (sensor_id)
"""


def sensor_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all lines into the keyed sensor table and return each row with its change type."""
    job = partial(
        jobs.upsert_sensor_table, initial=table_path(data_dir, "sensor_state")
    )
    return replay(read_table(spark, data_dir, "sensor_lines"), job).drop("seq")


FAN_OUT_SQL = f"""
WITH {sql.MESSAGE_READINGS}
SELECT sensor_id, count(*) AS n_records, count(*) AS n_documents,
    arg_max(temperature, {_MESSAGE_POSITION_SQL}) AS last_temperature
FROM message_readings GROUP BY ALL
"""


def topic_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise log, index and store per sensor after recovery from a failure between writes."""
    failing_job = partial(jobs.fan_out_topic, on_written=make_failure_hook("log"))
    messages = read_table(spark, data_dir, "sensor_topic")
    return replay_topic(messages, jobs.fan_out_topic, drill=failing_job)


RECEIVED_TOTALS_SQL = f"""
WITH {sql.READINGS}
SELECT sensor_id, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq,
    round(sum(temperature), 6) AS temperature_sum
FROM readings GROUP BY ALL
"""


def custom_sink_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a custom sink's contents per sensor after recovery from a mid-write failure."""
    failing_job = partial(jobs.deliver_to_folder, receiver_type=FailingSink)
    feed = read_table(spark, data_dir, "sensor_readings")
    return (
        replay_readings(feed, jobs.deliver_to_folder, drill=failing_job)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.round(F.sum("temperature"), 6).alias("temperature_sum"),
        )
    )


LATEST_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT sensor_id, arg_max(ts_ms, seq) AS arrived_ts_ms,
    arg_max(temperature, seq) AS arrived_temperature, max(ts_ms) AS newest_ts_ms,
    arg_max(temperature, (ts_ms, seq)) AS newest_temperature,
    arrived_ts_ms < newest_ts_ms AS is_outdated
FROM readings GROUP BY sensor_id
"""


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading by arrival order and by event time.

    Flags sensors for which last-write-wins keeps a stale value.
    """
    return get_latest_readings(load_device_readings(spark, data_dir))


FILE_CHANGES_SQL = f"""
WITH {sql.LINE_READINGS},
files AS (SELECT file_name, min(seq) AS file_order FROM sensor_lines GROUP BY ALL),
versions AS (
    SELECT file_name, file_order, sensor_id, arg_max(temperature, seq) AS temperature
    FROM line_readings JOIN files USING (file_name) GROUP BY ALL
    UNION ALL BY NAME SELECT * FROM sensor_state)
SELECT file_name, sensor_id, if(row_number() OVER applied = 1, 'insert', 'update') AS change_kind,
    lag(temperature) OVER applied AS old_temperature, temperature AS new_temperature
FROM versions WINDOW applied AS (PARTITION BY sensor_id ORDER BY file_order NULLS FIRST)
QUALIFY file_name IS NOT NULL
"""


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor file's inserts and updates, applying files in order of first ``seq``."""
    lines = read_table(spark, data_dir, "sensor_lines")
    files = lines.groupBy("file_name").agg(F.min("seq").alias("file_order"))
    initial_state = read_table(spark, data_dir, "sensor_state")
    return compute_upserts_per_file(
        initial_state, parse_valid_lines(lines, SENSOR_LINE), files
    )


RECONCILIATION_SQL = f"""
WITH {sql.READINGS},
feed AS (SELECT sensor_id, arg_max(temperature, seq) AS feed_temperature FROM readings GROUP BY ALL)
SELECT sensor_id, feed_temperature, temperature AS stored_temperature,
    CASE WHEN sensor_state.sensor_id IS NULL THEN 'missing'
         WHEN feed.sensor_id IS NULL THEN 'orphan'
         WHEN feed_temperature = temperature THEN 'current' ELSE 'stale' END AS finding
FROM feed FULL JOIN sensor_state USING (sensor_id)
"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored temperature table against the device feed."""
    return reconcile(
        read_table(spark, data_dir, "sensor_state"),
        load_device_readings(spark, data_dir),
    )


DAILY_SNAPSHOTS_SQL = f"""
WITH {sql.READINGS},
dated AS (SELECT *, {sql.to_utc_date(sql.ARRIVAL_MS)} AS arrival_date FROM readings),
dates AS (SELECT DISTINCT arrival_date AS snapshot_date FROM dated),
versions AS (SELECT * FROM dated UNION ALL BY NAME SELECT * FROM sensor_state)
SELECT snapshot_date, sensor_id, temperature, seq AS last_seq
FROM versions JOIN dates ON arrival_date IS NULL OR arrival_date <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, sensor_id ORDER BY seq DESC NULLS LAST) = 1
"""


def last_value_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return end-of-day snapshots of the keyed temperature table."""
    return write_daily_snapshots(
        spark,
        source=table_path(data_dir, "sensor_readings"),
        initial=table_path(data_dir, "sensor_state"),
        output=new_scratch_dir(spark, "snapshots"),
    )
