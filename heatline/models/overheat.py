"""Predict the probability that a sensor will exceed a temperature threshold within a horizon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import floor_to_interval
from heatline.models.history import HISTORY_LENGTH, with_lag_features
from heatline.operators.keyed import join_aggregate
from heatline.scratch import materialize

_FEATURE_COLUMNS = ["level", "peak", "projected"]
_FEATURE_BIN_WIDTH = 0.05
_DEFAULT_PROBABILITY = 0.5


def build_overheat_examples(
    readings: DataFrame, threshold: float, horizon_ms: int
) -> DataFrame:
    """Build an ``inputs`` feature array for each reading at or below ``threshold``.

    The features are log-scaled margins below the threshold for the current temperature, the recent
    peak and the trend projected ``horizon_ms`` ahead. Only current and earlier readings are used.
    """
    offsets = ", ".join(f"offset_{i}" for i in range(HISTORY_LENGTH))
    low_readings = with_lag_features(readings, include_current=True).where(
        F.col("temperature") <= threshold
    )
    features = low_readings.selectExpr(
        "*",
        f"level + greatest(0, {offsets}) AS peak",
        f"level + pace * steadiness * {horizon_ms} AS projected",
    )
    margins = ", ".join(
        f"log1p(greatest({threshold} - {name}, 0))" for name in _FEATURE_COLUMNS
    )
    return features.selectExpr(
        "seq", "sensor_id", "ts_ms", f"array({margins}) AS inputs"
    )


def with_overheat_label(
    examples: DataFrame, readings: DataFrame, threshold: float, horizon_ms: int
) -> DataFrame:
    """Add ``went_high``: whether the sensor exceeds ``threshold`` 1 to ``horizon_ms`` ms later.

    Time is split into buckets one horizon long. The label is true if the example's bucket has a
    later high reading or the next bucket has one within the horizon. This avoids a range join.
    """
    bucket = floor_to_interval(F.col("ts_ms"), horizon_ms)
    high_readings = readings.where(F.col("temperature") > threshold)
    previous_bucket = F.try_subtract(bucket, F.lit(horizon_ms))
    bucketed = high_readings.withColumn(
        "cell_ms", F.explode(F.array(bucket, previous_bucket))
    )
    bucket_stats = bucketed.groupBy("sensor_id", "cell_ms").agg(
        F.max(F.when(F.col("cell_ms") == bucket, F.col("ts_ms"))).alias("last_here_ms"),
        F.min(F.when(F.col("cell_ms") != bucket, F.col("ts_ms"))).alias(
            "first_next_ms"
        ),
    )
    joined = join_aggregate(
        examples.withColumn("cell_ms", bucket),
        bucket_stats,
        ["sensor_id", "cell_ms"],
        "left",
    )
    label_sql = f"coalesce(last_here_ms > ts_ms OR first_next_ms - ts_ms <= {horizon_ms}, false)"
    return joined.selectExpr(*examples.columns, f"{label_sql} AS went_high")


def train_overheat_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on labelled examples, or return None if there are none.

    Features are finely binned and each bin is weighted by its example count, so the cost of an
    optimiser iteration depends on the number of bins rather than the number of readings.
    """
    bin_cols = [
        F.rint(F.col("inputs")[i] / _FEATURE_BIN_WIDTH).alias(name)
        for i, name in enumerate(_FEATURE_COLUMNS)
    ]
    counts = materialize(
        examples.groupBy("went_high", *bin_cols).count(), "overheat-grid"
    )
    if counts.isEmpty():
        return None
    training_data = counts.select(
        array_to_vector(
            F.array(*[F.col(name) * _FEATURE_BIN_WIDTH for name in _FEATURE_COLUMNS])
        ).alias("features"),
        F.col("went_high").cast("double").alias("label"),
        "count",
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, tol=1e-4, maxIter=50
    )
    return estimator.fit(training_data)


def predict_overheat(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Predict each example's overheat ``probability``, defaulting to 0.5 without a model."""
    passthrough_cols = ["seq", "sensor_id", "went_high"]
    if model is None:
        return examples.select(
            *passthrough_cols, F.lit(_DEFAULT_PROBABILITY).alias("probability")
        )
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )
