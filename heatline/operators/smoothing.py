"""Exponential smoothing, a recurrence that built-in window functions cannot express.

The recurrence is linear in its initial value. Each block of readings can therefore be summarised
by a decay factor and an additive term, so the blocks of a hot key can run independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.operators.rolling import order_by_arrival
from heatline.operators.sequences import BLOCK_COLUMN, Sequences


def smooth_temperatures(readings: DataFrame, weight: float) -> DataFrame:
    """Compute ``smoothed = weight * temperature + (1 - weight) * previous_smoothed`` per reading.

    Each sensor's series is initialized with its first reading.
    """
    if not 0 < weight <= 1:
        raise ValueError("weight must be above 0 and at most 1.")
    ordered = order_by_arrival(readings.select("seq", "sensor_id", "temperature"))
    block_cols = ordered.block_columns
    rows = ordered.blocked
    first_value = F.col("temperature")
    weighted_value = weight * F.col("temperature")
    if ordered.has_hot_keys:
        rows = rows.join(
            _compute_block_initial_values(ordered, weight), block_cols, "left"
        )
        first_value = F.coalesce(
            weighted_value + (1 - weight) * F.col("start"), first_value
        )
    # The window also ensures each block's rows reach the Python task contiguous and sorted.
    is_block_start = (
        F.row_number().over(Window.partitionBy(*block_cols).orderBy("seq")) == 1
    )
    terms = rows.withColumn("opens", is_block_start).select(
        "seq",
        "sensor_id",
        "opens",
        F.when(F.col("opens"), first_value).otherwise(weighted_value).alias("added"),
    )
    return terms.mapInArrow(
        _make_smoothing_udf(1 - weight), "seq bigint, sensor_id string, smoothed double"
    )


def _compute_block_initial_values(ordered: Sequences, weight: float) -> DataFrame:
    """Compute the smoothed value just before each block of a hot key."""
    block_cols = ordered.block_columns
    age = (
        F.row_number().over(Window.partitionBy(*block_cols).orderBy(F.desc("seq"))) - 1
    )
    decay = F.lit(1 - weight)
    summaries = (
        ordered.hot_rows.withColumn("age", age)
        .groupBy(*block_cols)
        .agg(
            F.pow(decay, F.count("*")).alias("kept"),
            F.sum(F.pow(decay, "age") * weight * F.col("temperature")).alias("added"),
            F.min_by("temperature", "seq").alias("start"),
        )
    )

    def propagate_initial_values(sensor_blocks: pd.DataFrame) -> pd.DataFrame:
        sensor_blocks = sensor_blocks.sort_values(BLOCK_COLUMN)
        initial_values = [sensor_blocks["start"].iloc[0]]
        for decay_factor, additive_term in zip(
            sensor_blocks["kept"], sensor_blocks["added"]
        ):
            initial_values.append(initial_values[-1] * decay_factor + additive_term)
        return sensor_blocks.assign(start=initial_values[:-1])

    initialized_blocks = summaries.groupBy("sensor_id").applyInPandas(
        propagate_initial_values, summaries.schema
    )
    return initialized_blocks.select(*block_cols, "start")


def _make_smoothing_udf(
    decay: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a UDF that evaluates the recurrence over sorted blocks, one Arrow batch at a time."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_smoothed = 0.0
        for batch in batches:
            values = batch["added"].to_numpy(zero_copy_only=False, writable=True)
            decay_factors = np.where(batch["opens"], 0.0, decay)
            values[0] += decay_factors[0] * last_smoothed
            decay_factors[0] = 0.0
            # Prefix scan: each pass doubles the number of rows accumulated into each value.
            stride = 1
            while decay_factors.any():
                values[stride:] += decay_factors[stride:] * values[:-stride]
                decay_factors[stride:] = (
                    decay_factors[stride:] * decay_factors[:-stride]
                )
                stride *= 2
            last_smoothed = values[-1]
            yield batch.select(["seq", "sensor_id"]).append_column(
                "smoothed", pa.array(values)
            )

    return smooth_batches
