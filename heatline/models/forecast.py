"""One-step-ahead sensor temperature forecasting.

A linear model predicts the change from the sensor's current level using its recent offsets. Each
offset is used both raw and weighted by steadiness, so a single model can smooth noisy sensors and
extrapolate steady trends.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.models.history import HISTORY_LENGTH, SPIKE_DEGREES, with_lag_features

_OFFSET_COLUMNS = [f"offset_{i}" for i in range(1, HISTORY_LENGTH)]


def build_forecast_examples(readings: DataFrame, max_gap_ms: int) -> DataFrame:
    """Build an example for each reading within ``max_gap_ms`` of the previous one.

    The ``inputs`` features are derived from earlier readings only.
    """
    offsets = ", ".join(f"coalesce({name}, 0) AS {name}" for name in _OFFSET_COLUMNS)
    return (
        with_lag_features(readings, include_current=False)
        .where(f"age_0 <= {max_gap_ms}")
        .selectExpr(
            "seq",
            "sensor_id",
            "ts_ms",
            "temperature",
            "value_0 AS previous_temperature",
            "level",
            f"struct({offsets}, steadiness) AS inputs",
        )
    )


def train_forecast_model(
    examples: DataFrame, spike_degrees: float = SPIKE_DEGREES
) -> LinearRegressionModel | None:
    """Fit the model in one pass, or return None if there are no usable training examples.

    Changes larger than ``spike_degrees`` are outliers that would dominate a least-squares fit, so
    they are excluded from training but still get predictions. Pass infinity to disable the filter.
    """
    labelled = examples.selectExpr("inputs", "temperature - level AS label")
    inliers = labelled.where(F.abs("label") <= spike_degrees)
    if inliers.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=1e-4).fit(_with_features(inliers))


def predict_temperature(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``predicted``, falling back to the previous temperature if ``model`` is None."""
    passthrough_cols = ["seq", "sensor_id", "temperature", "previous_temperature"]
    if model is None:
        return examples.selectExpr(
            *passthrough_cols, "previous_temperature AS predicted"
        )
    predictions = model.transform(_with_features(examples))
    return predictions.selectExpr(*passthrough_cols, "level + prediction AS predicted")


def _with_features(examples: DataFrame) -> DataFrame:
    offsets = [F.col(f"inputs.{name}") for name in _OFFSET_COLUMNS]
    weighted_offsets = [offset * F.col("inputs.steadiness") for offset in offsets]
    return examples.withColumn(
        "features", array_to_vector(F.array(*offsets, *weighted_offsets))
    )
