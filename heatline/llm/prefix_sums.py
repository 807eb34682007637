"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.scratch import materialize


def add_prefix_sum(
    df: DataFrame, group_key: Column, order_by: list[Column], value_column: str
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value_column`` over the preceding rows in each group.

    ``order_by`` must have no ties. Rows are split into range partitions of similar size, each
    summed by its own task. Only a group's per-range totals pass through a single task. Range
    boundaries come from sampling, so the partitions are materialized before use. The choice of
    boundaries does not affect the result.
    """
    partitioned_df = df.withColumn("_group", F.struct(group_key)).repartitionByRange(
        "_group", *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    def sum_preceding(column: str, window) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_frame), F.lit(0))

    range_totals = partitioned_df.groupBy("_group", "_range").agg(
        F.sum(value_column).alias("_carried")
    )
    range_offsets = range_totals.withColumn(
        "_carried",
        sum_preceding("_carried", Window.partitionBy("_group").orderBy("_range")),
    )
    local_sum = sum_preceding(
        value_column, Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    joined_df = partitioned_df.join(range_offsets, ["_group", "_range"])
    return joined_df.select(
        *df.columns, (F.col("_carried") + local_sum).alias("sum_before")
    )
