"""Unsupervised sensor fault detection.

Fault metrics are computed per sensor and compared across the fleet. A sensor is faulty if any
metric is far above the fleet median (the modified z-score of Iglewicz and Hoaglin, scaled by the
mean absolute deviation because the metrics are zero for most sensors).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.defaults import HIGH_TEMPERATURE
from heatline.functions.clock import HOUR_MS, MINUTE_MS, floor_to_interval
from heatline.models.history import HISTORY_LENGTH, with_lag_features
from heatline.scratch import materialize

# Maps each fault type to the metric that detects it.
FAULT_METRICS = {
    "sticking": "stuck_share",
    "spiking": "spike_share",
    "drifting": "drift_degrees",
    "noisy": "noise_degrees",
}
OUTLIER_SCORE = 3.5

# Smooth metrics with this pseudocount of healthy readings, so short histories do not inflate them.
_PRIOR_READINGS = 20
# Number of time segments compared to measure drift. At least this many minus one are required.
_NUM_SEGMENTS = 5

VALID_TEMPERATURE_RANGE = (-274.0, 1_000.0)
# A baseline that changes faster than this indicates real heating rather than drift.
MAX_DRIFT_PER_HOUR = 1.0


def compute_fault_metrics(
    readings: DataFrame, valid_range: tuple[float, float] = VALID_TEMPERATURE_RANGE
) -> DataFrame:
    """Compute the reading count ``n`` and the fault metrics for each sensor.

    * ``stuck_share``: fraction of readings identical to the previous several;
    * ``spike_share``: fraction of readings far from their neighbours, ignoring one spike;
    * ``drift_degrees``: baseline shift sustained over the entire history. The history is split
      into time segments, and drift is the smallest change between consecutive medians if they are
      monotonic. A sensor that is stable and then heats up therefore has no drift;
    * ``noise_degrees``: mean absolute change between readings, excluding steady trends.

    Temperatures are clamped to ``valid_range`` so that one extreme sensor cannot dominate the
    fleet-wide scale.
    """
    is_stuck = " AND ".join(f"offset_{i} = 0" for i in range(HISTORY_LENGTH))
    lower_bound, upper_bound = map(F.lit, valid_range)
    clamped = F.greatest(lower_bound, F.least("temperature", upper_bound))
    history = with_lag_features(
        readings.withColumn("temperature", clamped), include_current=True
    )
    aggregations = {
        "n": "count(*)",
        "n_stuck": f"count_if({is_stuck})",
        "n_spikes": "count_if(level != temperature)",
        "jitter": "coalesce(sum(abs(offset_1) * (1 - steadiness)), 0)",
    }
    minute_stats = history.groupBy(
        "sensor_id", floor_to_interval(F.col("ts_ms"), MINUTE_MS).alias("minute")
    ).agg(
        F.expr("avg(level) AS level"),
        *[F.expr(sql).alias(name) for name, sql in aggregations.items()],
    )
    sums = [F.sum(name).alias(name) for name in aggregations]
    sensor_window = Window.partitionBy("sensor_id")
    segmented = minute_stats.withColumn(
        "part", F.ntile(_NUM_SEGMENTS).over(sensor_window.orderBy("minute"))
    )
    segment_stats = segmented.groupBy("sensor_id", "part").agg(
        F.median("level").alias("baseline"), *sums
    )
    baseline_delta = F.col("baseline") - F.lag("baseline").over(
        sensor_window.orderBy("part")
    )
    drift = F.expr(
        f"IF(count(*) < {_NUM_SEGMENTS - 1}, 0, greatest(min(step), -max(step), 0)) AS drift"
    )
    smoothed_count = f"(n + {_PRIOR_READINGS})"
    return (
        segment_stats.withColumn("step", baseline_delta)
        .groupBy("sensor_id")
        .agg(drift, *sums)
        .selectExpr(
            "sensor_id",
            "n",
            f"n_stuck / {smoothed_count} AS stuck_share",
            f"greatest(n_spikes - 1, 0) / {smoothed_count} AS spike_share",
            f"drift * n / {smoothed_count} AS drift_degrees",
            f"jitter / {smoothed_count} AS noise_degrees",
        )
    )


def detect_faults(
    readings: DataFrame, valid_range: tuple[float, float] = VALID_TEMPERATURE_RANGE
) -> DataFrame:
    """Flag sensors whose fault metrics are outliers within the fleet.

    Returns the output of `compute_fault_metrics` plus the highest ``fault_score``, the
    corresponding ``fault`` (null if healthy) and ``is_faulty``.
    """
    metrics = materialize(compute_fault_metrics(readings, valid_range), "symptoms")
    medians = metrics.agg(
        *[F.percentile_approx(name, 0.5) for name in FAULT_METRICS.values()]
    ).first()
    deviations = [
        F.col(name) - F.lit(median)
        for name, median in zip(FAULT_METRICS.values(), medians)
    ]
    scales = metrics.agg(
        *[F.avg(F.abs(d)) * math.sqrt(math.pi / 2) for d in deviations]
    ).first()
    scores = [
        F.struct(
            F.coalesce(F.try_divide(deviation, F.lit(scale)), F.lit(0.0)).alias(
                "score"
            ),
            F.lit(fault).alias("fault"),
        )
        for fault, deviation, scale in zip(FAULT_METRICS, deviations, scales)
    ]
    return metrics.withColumn("worst", F.greatest(*scores)).selectExpr(
        *metrics.columns,
        "worst.score AS fault_score",
        f"IF(worst.score > {OUTLIER_SCORE}, worst.fault, NULL) AS fault",
        f"worst.score > {OUTLIER_SCORE} AS is_faulty",
    )


def mute_fault_alerts(
    alerts: DataFrame, faults: DataFrame, threshold: float = HIGH_TEMPERATURE
) -> DataFrame:
    """Add the sensor's ``fault`` to each rising alert and set ``is_muted`` if it explains the rise.

    A fault explains a rise up to the sensor's noise, plus a drift allowance for drifting sensors. A
    faulty sensor can still overheat, so larger rises and those crossing ``threshold`` are never
    muted.
    """
    faulty_sensors = faults.where("is_faulty").select(
        "sensor_id", "fault", "noise_degrees"
    )
    max_drift = f"(alert_ms - rise_ms) / {HOUR_MS} * {MAX_DRIFT_PER_HOUR}"
    tolerance = f"noise_degrees + IF(fault = 'drifting', {max_drift}, 0)"
    crosses_threshold = (
        f"rise_temperature <= {threshold} AND alert_temperature > {threshold}"
    )
    is_muted = f"alert_temperature - rise_temperature <= {tolerance} AND NOT ({crosses_threshold})"
    return alerts.join(faulty_sensors, "sensor_id", "left").selectExpr(
        *alerts.columns, "fault", f"fault IS NOT NULL AND {is_muted} AS is_muted"
    )
