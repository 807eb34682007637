"""Ingestion and validation queries for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.jobs import ingest as jobs
from heatline.jobs.retention import load_with_retention
from heatline.operators.mixed import parse_typed_items
from heatline.operators.reports import count_daily_outcomes
from heatline.operators.routing import union_labelled
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.lines import (
    KEY_LINE,
    LETTER_LINE,
    PROBE_LINE,
    SENSOR_LINE,
    drop_celsius_sign,
    semicolons_to_commas,
    trim_time,
)
from heatline.sources.tables import read_table, table_path
from heatline.sources.topic import MESSAGE_KEY_COLUMNS
from heatline.streaming.replay import replay, replay_topic

FEED_FORMATS = {
    "sensor_lines": SENSOR_LINE,
    "probe_lines": PROBE_LINE,
    "key_lines": KEY_LINE,
    "letter_lines": LETTER_LINE,
}

LINE_OUTCOMES_SQL = f"""
SELECT seq, file_name, outcome,
    if(outcome = 'ok', id, NULL) AS sensor_id,
    if(outcome = 'ok', ts, NULL) AS ts,
    if(outcome = 'ok', temperature, NULL) AS temperature
FROM {sql.PARSED_SENSOR_LINES}
"""


def sensor_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sensor lines and return each line's parsed reading or quarantine reason."""
    source = table_path(data_dir, "sensor_lines")
    output = new_scratch_dir(spark, "file-ingest")
    loaded = jobs.ingest_sensor_lines(spark, source, output)
    return loaded.select(
        "seq", "file_name", "outcome", "sensor_id", "ts", "temperature"
    )


REPAIR_OUTCOMES_SQL = f"""
WITH cut AS (
    SELECT seq, line AS raw_line, outcome = 'ok' AS was_valid,
        string_split(if(contains(line, ','), line, replace(line, ';', ',')), ',') AS parts
    FROM {sql.PARSED_SENSOR_LINES}),
repaired AS (
    SELECT *, concat_ws(',', parts[1], regexp_replace(parts[2], '^ +| +$', '', 'g'),
        regexp_replace(parts[3], '°C$', '')) AS line
    FROM cut),
judged AS (SELECT *, outcome = 'ok' AS is_valid FROM {sql.parse_sensor_lines_sql("repaired")})
SELECT seq, if(was_valid, 'loaded', if(is_valid, 'repaired', 'quarantined')) AS outcome,
    if(is_valid, id, NULL) AS sensor_id, if(is_valid, ts, NULL) AS ts,
    if(is_valid, temperature, NULL) AS temperature, if(was_valid, NULL, raw_line) AS raw_line
FROM judged
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sensor lines after ingestion and a quarantine replay with three common repairs."""
    output = new_scratch_dir(spark, "quarantine-replay")
    jobs.ingest_sensor_lines(spark, table_path(data_dir, "sensor_lines"), output)
    repairs = [semicolons_to_commas, trim_time, drop_celsius_sign]
    lines = jobs.replay_quarantine(
        spark, f"{output}/readings", f"{output}/quarantine", repairs
    )
    outcome_expr = (
        "IF(outcome != 'ok', 'quarantined', IF(raw_line IS NULL, 'loaded', 'repaired'))"
    )
    return lines.selectExpr(
        "seq",
        f"{outcome_expr} AS outcome",
        *SENSOR_LINE.columns,
        "coalesce(raw_line, line) AS raw_line",
    )


RETAINED_TIERS_SQL = f"""
WITH {sql.READINGS},
tiered AS (
    SELECT *, ts_ms < max({sql.floor_to_interval(sql.ARRIVAL_MS, 86_400_000)}) OVER () AS is_expired
    FROM readings)
SELECT if(is_expired, 'hour', 'raw') AS tier, sensor_id,
    if(is_expired, {sql.floor_to_interval("ts_ms", 3_600_000)}, ts_ms) AS start_ms,
    count(*) AS n, min(seq) AS first_seq, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM tiered GROUP BY tier, sensor_id, start_ms, if(is_expired, NULL, seq)
"""


def reading_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in daily batches and return the retained readings and hourly aggregates."""
    source = table_path(data_dir, "sensor_readings")
    return load_with_retention(spark, source, new_scratch_dir(spark, "retention"))


MESSAGE_OUTCOMES_SQL = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN payload IS NULL THEN 'no_payload' WHEN line IS NULL THEN 'not_utf8'
         ELSE outcome END AS outcome,
    if(outcome = 'ok', id, NULL) AS sensor_id,
    if(outcome = 'ok', ts, NULL) AS ts_ms,
    if(outcome = 'ok', temperature, NULL) AS temperature
FROM {sql.PARSED_MESSAGES}
"""


def sensor_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each message's parsed reading or quarantine reason."""
    loaded = replay_topic(
        read_table(spark, data_dir, "sensor_topic"), jobs.ingest_sensor_topic
    )
    return loaded.select(
        *MESSAGE_KEY_COLUMNS, "outcome", "sensor_id", "ts_ms", "temperature"
    )


LABELLED_FEED_SQL = f"""
WITH {sql.LINE_READINGS}, {sql.MESSAGE_READINGS}, {sql.READINGS}
SELECT 'file' AS origin, 0::BIGINT AS origin_partition, seq AS origin_position, sensor_id,
    try_cast(ts::HUGEINT * 1000 AS BIGINT) AS ts_ms, temperature
FROM line_readings
UNION ALL
SELECT 'topic', msg_partition, msg_offset, sensor_id, ts_ms, temperature FROM message_readings
UNION ALL
SELECT 'device', 0, seq, sensor_id, ts_ms, temperature FROM readings
"""


def sensor_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the file, topic and device readings, with source labels and millisecond timestamps."""
    return jobs.unify_sources(
        spark,
        files=table_path(data_dir, "sensor_lines"),
        topic=table_path(data_dir, "sensor_topic"),
        devices=table_path(data_dir, "sensor_readings"),
        output=new_scratch_dir(spark, "labelled-feed"),
    )


RESUMED_OFFSETS_SQL = """
WITH subscribed AS (
    SELECT DISTINCT msg_partition, msg_offset,
        unnest((SELECT list(DISTINCT consumer_group) FROM topic_offsets)) AS consumer_group
    FROM sensor_topic)
SELECT consumer_group, msg_partition,
    count(*) FILTER (msg_offset >= next_offset) AS n_received,
    min(msg_offset) FILTER (msg_offset >= next_offset) AS first_offset,
    greatest(max(msg_offset) + 1, max(next_offset)) AS new_offset
FROM subscribed LEFT JOIN topic_offsets USING (consumer_group, msg_partition)
GROUP BY ALL
"""


def topic_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group and return its message count and offsets per partition."""
    committed_offsets = jobs.resume_consumer_groups(
        spark,
        topic=table_path(data_dir, "sensor_topic"),
        offsets=table_path(data_dir, "topic_offsets"),
        output=new_scratch_dir(spark, "consumer-groups"),
    )
    return committed_offsets.where("n_received IS NOT NULL").selectExpr(
        "consumer_group",
        "msg_partition",
        "n_received",
        "first_offset",
        "next_offset AS new_offset",
    )


FILE_VALIDATION_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (outcome NOT IN ('ok', 'blank')) AS n_bad,
    min(seq) FILTER (outcome NOT IN ('ok', 'blank')) AS first_bad_seq,
    if(n_bad = 0, count(*) FILTER (outcome = 'ok'), 0) AS n_loaded
FROM {sql.PARSED_SENSOR_LINES} GROUP BY file_name
"""


def sensor_file_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid files and report each file's line counts and first malformed line."""
    source = table_path(data_dir, "sensor_lines")
    return jobs.load_clean_files(spark, source, new_scratch_dir(spark, "strict-load"))


LOADED_RANGES_SQL = f"""
SELECT id AS sensor_id, count(*) AS n, min(ts) AS min_ts, max(ts) AS max_ts,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM {sql.PARSED_FILE_LINES} WHERE outcome = 'ok' GROUP BY id
"""


def sensor_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from a directory and return each sensor's reading count and value ranges."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return (
        replay(lines, jobs.ingest_sensor_folder, as_text=True)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


VALID_READINGS_SQL = (
    f"WITH {sql.READINGS} SELECT seq, sensor_id, ts_ms, temperature FROM readings"
)


def custom_source_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from a Python data source that is cancelled midway and then resumed."""
    scratch_dir = new_scratch_dir(spark, "archive")
    paths = (
        table_path(data_dir, "sensor_readings"),
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )
    jobs.load_archive(spark, *paths, cancel_after=1)
    return jobs.load_archive(spark, *paths)


TYPED_ITEMS_SQL = r"""
WITH parsed AS (
    SELECT seq, trim(item_json, e' \t\r\n') AS text,
        CASE WHEN json_valid(item_json) THEN item_json::JSON END AS item
    FROM mixed_values),
classified AS (
    SELECT *, CASE
        WHEN json_type(item) LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN item IS NOT NULL AND regexp_matches(text, '^-?[0-9]') THEN 'double'
        WHEN json_type(item) = 'VARCHAR' THEN 'string'
        WHEN json_array_length(item) = 2 AND json_type(item, '$[0]') = 'VARCHAR'
            AND json_type(item, '$[1]') LIKE '%BIGINT'
            AND try_cast(item ->> '$[1]' AS BIGINT) IS NOT NULL THEN 'pair'
        ELSE 'other' END AS kind
    FROM parsed)
SELECT seq, kind,
    (CASE kind WHEN 'integer' THEN text WHEN 'pair' THEN item ->> '$[1]' END)::BIGINT AS int_value,
    (CASE kind WHEN 'double' THEN text END)::DOUBLE AS double_value,
    CASE kind WHEN 'string' THEN item ->> '$' WHEN 'pair' THEN item ->> '$[0]' END AS text_value
FROM classified
"""


def mixed_value_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each item in the mixed-type feed into its ``kind`` and typed value."""
    return parse_typed_items(read_table(spark, data_dir, "mixed_values"))


DAILY_OUTCOMES_SQL = f"""
WITH lines AS (
    SELECT 'sensor_lines' AS feed, seq, arrived_at, outcome FROM {sql.PARSED_SENSOR_LINES}
    UNION ALL SELECT 'probe_lines', seq, arrived_at, outcome FROM {sql.PARSED_PROBE_LINES}
    UNION ALL SELECT 'key_lines', seq, arrived_at, outcome FROM {sql.PARSED_KEY_LINES}
    UNION ALL SELECT 'letter_lines', seq, arrived_at, outcome FROM {sql.PARSED_LETTER_LINES})
SELECT feed, {sql.to_utc_date(sql.ARRIVAL_MS)} AS arrival_date, outcome,
    count(*) AS n, min(seq) AS first_seq
FROM lines GROUP BY ALL
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per day for all four delimited feeds."""
    reports = {
        feed: count_daily_outcomes(read_table(spark, data_dir, feed), line_format)
        for feed, line_format in FEED_FORMATS.items()
    }
    return union_labelled("feed", **reports)
