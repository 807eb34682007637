"""Filter, tag, split and merge readings in batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.defaults import HIGH_TEMPERATURE

HIGH, LOW = "high", "low"


def temperature_tag(temperature: Column, threshold: float = HIGH_TEMPERATURE) -> Column:
    """Return ``high`` for temperatures above the threshold, otherwise ``low``."""
    return F.when(temperature > threshold, HIGH).otherwise(LOW)


def with_tag(readings: DataFrame, threshold: float = HIGH_TEMPERATURE) -> DataFrame:
    """Add each reading's ``tag``."""
    return readings.withColumn("tag", temperature_tag(F.col("temperature"), threshold))


def filter_by_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """Return the rows whose ``tag`` is in ``tags``. Repeated tags do not duplicate rows."""
    return tagged.where(F.col("tag").isin(*tags))


def with_tags(rows: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add ``tags``, a possibly empty array naming the ``conditions`` that each row matches."""
    return rows.withColumn("tags", _matching_condition_names(conditions))


def route_to_subscribers(
    tagged: DataFrame, subscriptions: Mapping[str, list[str]]
) -> DataFrame:
    """Emit each row once per ``subscriber`` to any of its ``tags``, in a single pass."""
    conditions = {
        name: F.arrays_overlap("tags", F.lit(tags))
        for name, tags in subscriptions.items()
    }
    return tagged.withColumn(
        "subscriber", F.explode(_matching_condition_names(conditions))
    )


def has_prefix(prefix: str) -> Column:
    """Return whether ``sensor_id`` starts with the literal string ``prefix``."""
    return F.col("sensor_id").startswith(prefix)


def union_all(*branches: DataFrame) -> DataFrame:
    """Union branches that have the same columns by name, keeping duplicates."""
    return reduce(lambda acc, branch: acc.unionByName(branch), branches)


def union_labelled(label: str, **branches: DataFrame) -> DataFrame:
    """Union the branches, prepending a ``label`` column with each row's branch name."""
    labelled = [
        rows.select(F.lit(name).alias(label), "*") for name, rows in branches.items()
    ]
    return union_all(*labelled)


def merge_branches(label: str, columns: list[str], **branches: DataFrame) -> DataFrame:
    """Select ``columns`` from branches with different schemas and apply `union_labelled`."""
    return union_labelled(
        label, **{name: rows.select(*columns) for name, rows in branches.items()}
    )


def merge_high_and_low(tagged: DataFrame) -> DataFrame:
    """Merge projected high warnings and full low readings into sensor ID, temperature and tag."""
    common_cols = ["sensor_id", "temperature"]
    warnings = filter_by_tags(tagged, HIGH).select(*common_cols)
    merged = merge_branches(
        "tag", common_cols, high=warnings, low=filter_by_tags(tagged, LOW)
    )
    return merged.select(*common_cols, "tag")


def filter_by_lane_parity(numbers: DataFrame, n_lanes: int = 2) -> DataFrame:
    """Assign rows to lanes round-robin by ``seq`` and keep those where ``x % 2`` equals the lane.

    Lanes are derived from the data, not from the task that processes a row, so the result is the
    same on any cluster. The remainder has the sign of ``x``, so negative odd values are dropped.
    """
    with_lane = numbers.withColumn("lane", F.pmod("seq", F.lit(n_lanes)).cast("int"))
    return with_lane.where("x % 2 = lane").select("seq", "lane", "x")


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def merger(n_groups: int = 64) -> Column:
    """Return a key that groups partitions for tree aggregation, so no task merges all sketches."""
    return (F.spark_partition_id() % n_groups).alias("merger")
