"""Watermark and late-event queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatline.defaults import WINDOW_MS
from heatline.jobs import watermarks as jobs
from heatline.operators import lateness
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.lines import KEY_LINE, parse_valid_lines
from heatline.sources.tables import read_table, table_path
from heatline.streaming.replay import Job, replay, replay_readings


def watermark_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second totals per key using a periodic watermark with a one-minute delay."""
    return _replay_window_totals(spark, data_dir, jobs.sum_keyed_windows)


LETTER_WINDOWS_SQL = f"""
WITH letters AS (
    SELECT id AS letter, ts // 5000 * 5000 AS start_ms,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {sql.PARSED_LETTER_LINES} WHERE outcome = 'ok')
SELECT letter, start_ms, count(*) AS n
FROM letters WHERE front IS NULL OR start_ms + 5000 > front - 1000 GROUP BY ALL
"""


def letter_window_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second counts per letter using a per-event watermark with a one-second delay."""
    lines = read_table(spark, data_dir, "letter_lines")
    return replay(lines, jobs.count_letter_windows, closing=True)


def _on_time_totals_sql(watermark_expr: str) -> str:
    return f"""
WITH {sql.KEY_EVENTS}
SELECT event_key, start_ms, count(*) AS n, sum(ts_ms)::BIGINT AS ts_sum
FROM key_events WHERE coalesce(start_ms + 5000 > {watermark_expr}, true) GROUP BY ALL
"""


ASCENDING_WINDOWS_SQL = _on_time_totals_sql("front")


def ascending_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second totals per key using a zero-delay watermark that any event can advance."""
    job = partial(jobs.sum_exact_windows, delay_ms=lateness.ASCENDING.delay_ms)
    return _replay_window_totals(spark, data_dir, job)


BOUNDED_WINDOWS_SQL = _on_time_totals_sql("front - 5000000")


def bounded_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second totals per key, allowing events up to 5000 seconds out of order."""
    return _replay_window_totals(spark, data_dir, jobs.sum_exact_windows)


PUNCTUATED_WINDOWS_SQL = _on_time_totals_sql("marker_front - 1000")


def punctuated_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second totals per key, advancing the watermark only on marker events."""
    return _replay_window_totals(spark, data_dir, jobs.sum_marked_windows)


LATE_FLAGS_SQL = f"""
WITH {sql.KEY_EVENTS}
SELECT seq, event_key, ts_ms, front - 5000000 AS watermark_ms,
    coalesce(start_ms + 5000 <= watermark_ms, false) AS is_late
FROM key_events
"""


def late_rows_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its watermark on arrival and a late flag, under the bounded policy."""
    flagged = lateness.flag_late_events(
        _read_key_events(spark, data_dir), lateness.BOUNDED, WINDOW_MS
    )
    return flagged.select("seq", "event_key", "ts_ms", "watermark_ms", "is_late")


OUT_OF_ORDER_EVENTS_SQL = f"""
WITH {sql.KEY_EVENTS}
SELECT seq, event_key, ts_ms, front - ts_ms AS behind_ms, start_ms + 5000 <= front AS is_dropped
FROM key_events WHERE ts_ms < front
"""


def ascending_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order events, flagging those that a zero-delay watermark drops."""
    return lateness.find_out_of_order_events(
        _read_key_events(spark, data_dir), WINDOW_MS
    )


POLICY_LOSSES_SQL = f"""
WITH {sql.KEY_EVENTS},
judged AS (
    SELECT event_key, start_ms,
        unnest(['ascending', 'source', 'periodic', 'bounded', 'punctuated']) AS policy,
        unnest([front, front - 1000, front - 60000, front - 5000000, marker_front - 1000]) AS mark
    FROM key_events),
windows AS (
    SELECT policy, count(*) AS n, count(*) FILTER (start_ms + 5000 <= mark) AS late
    FROM judged GROUP BY policy, event_key, start_ms)
SELECT policy, coalesce(sum(n), 0)::BIGINT AS n_events, coalesce(sum(late), 0)::BIGINT AS n_late,
    count(*) FILTER (late > 0) AS n_windows_hit, count(*) FILTER (late = n) AS n_windows_lost
FROM unnest(['ascending', 'source', 'periodic', 'bounded', 'punctuated']) AS policies(policy)
LEFT JOIN windows USING (policy) GROUP BY policy
"""


def watermark_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and windows that each of the five watermark policies would drop."""
    return lateness.compare_policies(
        _read_key_events(spark, data_dir), lateness.POLICIES, WINDOW_MS
    )


WINDOW_CORRECTIONS_SQL = f"""
WITH {sql.KEY_EVENTS},
judged AS (SELECT *, front IS NULL OR start_ms + 5000 > front - 60000 AS on_time FROM key_events)
SELECT event_key, start_ms,
    count(*) FILTER (on_time) AS published_n, sum(if(on_time, ts_ms, 0))::BIGINT AS published_sum,
    count(*) AS corrected_n, sum(ts_ms)::BIGINT AS corrected_sum
FROM judged GROUP BY ALL HAVING NOT bool_and(on_time)
"""


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published and corrected totals for windows affected by late events."""
    output = new_scratch_dir(spark, "window-totals")
    jobs.publish_window_totals(spark, table_path(data_dir, "key_lines"), output)
    return _cast_sums_to_bigint(
        jobs.correct_window_totals(spark, output), "published_sum", "corrected_sum"
    )


WINDOW_CLOSINGS_SQL = f"""
WITH {sql.KEY_EVENTS},
advancing AS (
    SELECT seq AS closing_seq, ts_ms AS closing_ms, {sql.ARRIVAL_MS} AS closed_ms
    FROM key_events WHERE front IS NULL OR ts_ms > front)
SELECT start_ms, closing_seq, closed_ms - start_ms - 5000 AS wait_ms,
    count(*) FILTER (closing_seq IS NULL OR seq < closing_seq) AS n_before,
    count(*) FILTER (seq >= closing_seq) AS n_after
FROM key_events ASOF LEFT JOIN advancing ON start_ms + 65000 <= closing_ms
GROUP BY ALL
"""


def window_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's closing event and latency under a one-minute watermark delay."""
    events = _read_key_events(spark, data_dir)
    return lateness.find_window_closing_events(
        events, lateness.PERIODIC.delay_ms, WINDOW_MS
    )


LATE_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT seq, sensor_id, ts_ms, temperature,
    max(ts_ms) OVER (by_arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000
        AS watermark_ms
FROM readings WINDOW {sql.BY_ARRIVAL}
QUALIFY {sql.floor_to_interval("ts_ms", 5_000)} <= watermark_ms - 5000
"""


def late_readings_per_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that arrived late relative to their per-sensor watermark."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return replay_readings(readings, jobs.divert_late_readings)


def _read_key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_lines(read_table(spark, data_dir, "key_lines"), KEY_LINE)


def _replay_window_totals(spark: SparkSession, data_dir: str, job: Job) -> DataFrame:
    totals = replay(read_table(spark, data_dir, "key_lines"), job, closing=True)
    return _cast_sums_to_bigint(totals, "ts_sum")


def _cast_sums_to_bigint(totals: DataFrame, *sum_columns: str) -> DataFrame:
    """Cast timestamp sums to BIGINT, returning null on overflow. The stored sums remain exact."""
    return totals.withColumns(
        {name: totals[name].try_cast("bigint") for name in sum_columns}
    )
