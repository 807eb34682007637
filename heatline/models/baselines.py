"""Per-sensor temperature baselines, and anomaly scores for later readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.keyed import join_aggregate
from heatline.operators.quantiles import compute_exact_medians
from heatline.scratch import materialize


def compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's exact median (``baseline``) and median absolute ``deviation``."""
    counts = readings.groupBy("sensor_id", "temperature").agg(F.count("*").alias("n"))
    histogram = materialize(counts, "temperature-histogram")
    medians = compute_exact_medians(histogram, "sensor_id", ["temperature"]).toDF(
        "sensor_id", "baseline"
    )
    baselines = materialize(medians, "medians")
    distances = histogram.join(baselines, "sensor_id").withColumn(
        "distance", F.expr("abs(temperature - baseline)")
    )
    deviations = compute_exact_medians(
        distances, "sensor_id", ["distance", "temperature"]
    )
    return baselines.join(deviations.toDF("sensor_id", "deviation"), "sensor_id")


def score_readings(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each reading by its distance from the baseline, in median absolute deviations.

    ``score`` is null if the sensor has no baseline or its deviation is zero.
    """
    return join_aggregate(readings, baselines, ["sensor_id"], "left").selectExpr(
        "seq",
        "sensor_id",
        "baseline",
        "deviation",
        "try_divide(abs(temperature - baseline), deviation) AS score",
    )
