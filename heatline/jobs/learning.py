"""Jobs that train on readings before a cutoff date and score readings from that date onward."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from heatline.defaults import ALERT_INTERVAL_MS, HIGH_TEMPERATURE
from heatline.functions.clock import start_of_day
from heatline.models.baselines import compute_baselines, score_readings
from heatline.models.forecast import (
    predict_temperature,
    build_forecast_examples,
    train_forecast_model,
)
from heatline.models.overheat import (
    predict_overheat,
    build_overheat_examples,
    train_overheat_model,
    with_overheat_label,
)
from heatline.scratch import materialize
from heatline.sinks.tables import publish_table
from heatline.sources.tables import read_readings


def forecast_temperatures(
    spark: SparkSession,
    source: str,
    output: str,
    score_from: date,
    gap_ms: int = ALERT_INTERVAL_MS,
) -> DataFrame:
    """Train and save a model of each sensor's next temperature, then predict from ``score_from`` onward."""
    train_filter = f"ts_ms < {start_of_day(score_from)}"
    examples = materialize(
        build_forecast_examples(read_readings(spark, source), gap_ms), "examples"
    )
    model = _save_and_reload(
        train_forecast_model(examples.where(train_filter)), f"{output}/model"
    )
    return predict_temperature(examples.where(f"NOT {train_filter}"), model)


def predict_overheating(
    spark: SparkSession,
    source: str,
    output: str,
    score_from: date,
    threshold: float = HIGH_TEMPERATURE,
    horizon_ms: int = ALERT_INTERVAL_MS,
) -> DataFrame:
    """Train and save an overheating model, then score readings from ``score_from`` onward.

    The model predicts whether a sensor goes from low to high within ``horizon_ms``. To avoid
    leakage, readings in the scoring period are excluded from both training examples and labels.
    """
    train_filter = f"ts_ms < {start_of_day(score_from)}"
    readings = read_readings(spark, source)
    examples = materialize(
        build_overheat_examples(readings, threshold, horizon_ms), "examples"
    )

    def label_examples(condition: str) -> DataFrame:
        return with_overheat_label(
            examples.where(condition), readings.where(condition), threshold, horizon_ms
        )

    model = _save_and_reload(
        train_overheat_model(label_examples(train_filter)), f"{output}/model"
    )
    return predict_overheat(label_examples(f"NOT {train_filter}"), model)


def score_anomalies(
    spark: SparkSession, source: str, output: str, score_from: date
) -> DataFrame:
    """Write per-sensor baselines from arrivals before ``score_from`` and score the rest against them."""
    train_filter = f"arrived_at < timestamp_millis({start_of_day(score_from)})"
    readings = read_readings(spark, source)
    baselines = publish_table(
        compute_baselines(readings.where(train_filter)), f"{output}/baselines"
    )
    return score_readings(readings.where(f"NOT {train_filter}"), baselines)


def _save_and_reload(model: Model | None, path: str) -> Model | None:
    """Save and reload a model so that scoring uses the same artifact that consumers will load."""
    if model is None:
        return None
    model.save(path)
    return type(model).load(path)
