"""Operational reports on the sensor fleet and its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.functions.clock import SECOND_MS, arrival_ms, exceeds_gap_sql, utc_date
from heatline.operators.quantiles import compute_exact_medians
from heatline.operators.rising import ends_rising_streak, with_turn
from heatline.operators.rolling import order_by_arrival, order_by_event_time
from heatline.operators.sequences import highest, last_non_null
from heatline.operators.sessions import activity_cells, with_next_reading_time
from heatline.operators.windows import TimeWindows
from heatline.scratch import materialize
from heatline.sources.lines import LineFormat, parse_lines
from heatline.sources.tables import is_finite, filter_valid_readings

_YEAR_SECONDS = 365 * 24 * 60 * 60


def count_daily_outcomes(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the line count ``n`` and ``first_seq`` per UTC arrival date and parse outcome."""
    arrival_date = utc_date(arrival_ms()).alias("arrival_date")
    return (
        parse_lines(lines, line_format)
        .groupBy(arrival_date, "outcome")
        .agg(F.count("*").alias("n"), F.min("seq").alias("first_seq"))
    )


def count_daily_alerts(readings: DataFrame, interval_ms: int) -> DataFrame:
    """Count rising-streak and silence alerts per sensor and UTC date in one ordered pass."""
    silence_due_sql = f"try_add(ts_ms, {interval_ms})"
    due_times = F.array(
        F.when(ends_rising_streak(interval_ms), F.col("turn.ts_ms") + interval_ms),
        F.expr(f"IF(next_ms <= {silence_due_sql}, NULL, {silence_due_sql})"),
    )
    exploded_due_times = F.posexplode(due_times).alias("kind", "due_ms")
    alerts = with_turn(readings).select("sensor_id", exploded_due_times)
    alert_date = utc_date(F.col("due_ms")).alias("alert_date")
    return (
        alerts.where("due_ms IS NOT NULL")
        .groupBy("sensor_id", alert_date)
        .agg(
            F.expr("count_if(kind = 0) AS n_rising"),
            F.expr("count_if(kind = 1) AS n_silence"),
            F.expr("min(due_ms) AS first_alert_ms"),
        )
    )


def find_overheat_episodes(
    readings: DataFrame, threshold: float, gap_ms: int
) -> DataFrame:
    """Find runs of readings above ``threshold``, at most ``gap_ms`` apart, with length and peak."""
    previous = last_non_null("struct(ts_ms, temperature)", inclusive=False)
    high_readings = (
        order_by_event_time(readings)
        .running(before=previous)
        .where(f"temperature > {threshold}")
    )
    continues_episode = f"before.temperature > {threshold} AND NOT {exceeds_gap_sql('before.ts_ms', 'ts_ms', gap_ms)}"
    episode_rows = high_readings.running(
        first_seq=last_non_null(f"IF({continues_episode}, NULL, seq)")
    ).rows
    peak_sql = "min(struct(-temperature, ts_ms))"
    episodes = episode_rows.groupBy("first_seq", "sensor_id").agg(
        F.expr("min(ts_ms) AS start_ms"),
        F.expr("max(ts_ms) AS last_ms"),
        F.expr("count(*) AS n"),
        F.expr("max(temperature) AS peak_temperature"),
        F.expr(f"{peak_sql}.ts_ms AS peak_ms"),
    )
    return episodes.selectExpr("sensor_id", "* EXCEPT (sensor_id)")


def rank_hottest_sensors(
    readings: DataFrame, threshold: float, period_ms: int, limit: int
) -> DataFrame:
    """Return the top ``limit`` sensors per event-time period by peak above ``threshold``."""
    peaks = TimeWindows(period_ms).aggregate(
        readings.where(F.col("temperature") > threshold),
        ["sensor_id"],
        F.col("ts_ms"),
        max_temperature=F.max("temperature"),
        n_high=F.count("*"),
    )
    rank_window = Window.partitionBy("start_ms").orderBy(
        F.desc("max_temperature"), F.desc("n_high"), "sensor_id"
    )
    # Spark applies the limit per task before the shuffle, so no task gets all of a period's sensors.
    top_sensors = peaks.withColumn("place", F.row_number().over(rank_window)).where(
        f"place <= {limit}"
    )
    return top_sensors.select(
        "start_ms", "place", "sensor_id", "max_temperature", "n_high"
    )


def compute_sensor_health(
    feed: DataFrame, threshold: float, interval_ms: int
) -> DataFrame:
    """Compute health metrics for each sensor.

    Reports active time, silences, and counts of incomplete, high, resent and out-of-order rows.
    """
    # Null the timestamp of incomplete rows so they count only towards n_rows and n_incomplete.
    rows = feed.where("sensor_id IS NOT NULL").withColumn(
        "ts_ms", F.when(is_finite(F.col("temperature")), F.col("ts_ms"))
    )
    previous_max_ts = highest("ts_ms", inclusive=False)
    row_counts = (
        order_by_arrival(rows)
        .running(front=previous_max_ts)
        .rows.groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(ts_ms) AS n_usable"),
            F.expr(
                f"count_if(ts_ms IS NOT NULL AND temperature > {threshold}) AS n_high"
            ),
            F.expr("count_if(ts_ms < front) AS n_out_of_order"),
        )
    )

    cells = activity_cells(
        filter_valid_readings(feed),
        F.col("ts_ms"),
        interval_ms,
        n=F.count_distinct("ts_ms"),
    )
    is_silence = exceeds_gap_sql("last_ms", "resumed_ms", interval_ms)
    active_until = f"IF(resumed_ms IS NULL OR {is_silence}, last_ms, resumed_ms)"
    activity = (
        with_next_reading_time(cells)
        .groupBy("sensor_id")
        .agg(
            F.expr("sum(n) AS n_times"),
            F.expr(f"count_if({is_silence}) AS n_silences"),
            F.expr(f"sum({active_until} - first_ms) AS active_ms"),
        )
    )

    return (
        row_counts.join(activity, "sensor_id", "left")
        .fillna(0)
        .selectExpr(
            "sensor_id",
            "n_rows",
            "n_rows - n_usable AS n_incomplete",
            "n_high",
            "n_usable - n_times AS n_resent",
            "n_out_of_order",
            "n_silences",
            "active_ms",
        )
    )


def clock_offsets(readings: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Compute each sensor's clock offset (event time minus arrival time) and its ``verdict``.

    ``offset_seconds`` is the median offset, so late arrivals are not mistaken for a slow clock.
    A clock is ``fast`` or ``slow`` outside the tolerance, and ``reset`` if over a year behind.
    ``n_ahead`` and ``n_reset`` count individual readings, because a single future timestamp can
    advance a watermark. A clock with such readings but a median within tolerance is ``erratic``.
    """
    is_ahead = f"offset > {tolerance_seconds}"
    is_reset = f"offset < -{_YEAR_SECONDS}"
    offset = F.floor(F.col("ts_ms") / SECOND_MS) - F.floor(arrival_ms() / SECOND_MS)
    offset_counts = readings.groupBy("sensor_id", offset.alias("offset")).agg(
        F.count("*").alias("n")
    )
    histogram = materialize(offset_counts, "clock-offsets")
    anomaly_counts = histogram.groupBy("sensor_id").agg(
        F.expr(f"sum(IF({is_ahead}, n, 0)) AS n_ahead"),
        F.expr(f"sum(IF({is_reset}, n, 0)) AS n_reset"),
    )
    medians = compute_exact_medians(histogram, "sensor_id", ["offset"]).toDF(
        "sensor_id", "offset"
    )
    return medians.join(anomaly_counts, "sensor_id").selectExpr(
        "sensor_id",
        "offset AS offset_seconds",
        "n_ahead",
        "n_reset",
        f"""CASE WHEN {is_reset} THEN 'reset'
                 WHEN {is_ahead} THEN 'fast'
                 WHEN offset < -{tolerance_seconds} THEN 'slow'
                 WHEN n_ahead + n_reset > 0 THEN 'erratic'
                 ELSE 'ok' END AS verdict""",
    )
