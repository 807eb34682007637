"""Model training and scoring queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatline.defaults import ALERT_INTERVAL_MS
from heatline.jobs import learning as jobs
from heatline.models.clusters import cluster_sensors
from heatline.models.faults import detect_faults, mute_fault_alerts
from heatline.operators.rising import find_streak_alerts, with_turn
from heatline.plans import shared_sql as sql
from heatline.scratch import new_scratch_dir
from heatline.sources.tables import load_device_readings, table_path

SCORING_START_DATE = date(2024, 3, 1)
NUM_SENSOR_CLUSTERS = 5


def next_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring-period readings with predictions from a model trained on earlier data."""
    source = table_path(data_dir, "sensor_readings")
    return jobs.forecast_temperatures(
        spark, source, new_scratch_dir(spark, "forecast"), SCORING_START_DATE
    )


def overheat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-minute overheat probability and actual outcome for each scored low reading."""
    source = table_path(data_dir, "sensor_readings")
    return jobs.predict_overheating(
        spark, source, new_scratch_dir(spark, "overheat"), SCORING_START_DATE
    )


ANOMALY_SCORES_SQL = f"""
WITH {sql.READINGS},
dated AS (SELECT *, {sql.to_utc_date(sql.ARRIVAL_MS)} < '{SCORING_START_DATE}' AS is_past FROM readings),
centred AS (
    SELECT *, median(temperature) OVER (PARTITION BY sensor_id) AS baseline
    FROM dated WHERE is_past),
baselines AS (
    SELECT sensor_id, baseline, median(abs(temperature - baseline)) AS deviation
    FROM centred GROUP BY ALL)
SELECT seq, sensor_id, baseline, deviation,
    abs(temperature - baseline) / nullif(deviation, 0) AS score
FROM dated LEFT JOIN baselines USING (sensor_id) WHERE NOT is_past
"""


def temperature_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading in the scoring period by its deviation from the sensor's baseline."""
    source = table_path(data_dir, "sensor_readings")
    return jobs.score_anomalies(
        spark, source, new_scratch_dir(spark, "anomalies"), SCORING_START_DATE
    )


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by their typical temperature and variability."""
    return cluster_sensors(load_device_readings(spark, data_dir), NUM_SENSOR_CLUSTERS)


def sensor_fault_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fault indicators per sensor and flag outlier sensors as faulty."""
    return detect_faults(load_device_readings(spark, data_dir))


def muted_rising_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rising-temperature alerts, marking those explained by a sensor fault as muted."""
    readings = load_device_readings(spark, data_dir)
    alerts = find_streak_alerts(with_turn(readings), ALERT_INTERVAL_MS)
    return mute_fault_alerts(alerts, detect_faults(readings))
