"""Stateful per-key batch handlers that depend on arrival order; see `intake.with_seq_ordering`.

Spark's per-key stateful functions send all of a key's rows in a micro-batch to one Python task.
These handlers instead keep the few rows that summarize a key's history in a state table. The state
is prepended to each micro-batch, which then goes through the same skew-safe operator as historical
data. The table is versioned by batch, so a retried batch starts from the same state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatline.operators.keyed import get_latest_per_key, join_aggregate
from heatline.operators.windows import CountWindows, with_count_windows
from heatline.operators.words import count_words, compute_running_word_counts
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import SnapshotTable
from heatline.sources.tables import READING_SCHEMA
from heatline.streaming.outputs import BatchHandler

_TAIL_SCHEMA = "seq bigint, sensor_id string, temperature double, n_skipped bigint"


def with_sensor_state(
    spark: SparkSession,
    state_path: str,
    remember_highest: Column,
    operator: Callable[[DataFrame], DataFrame],
    emit: BatchHandler,
) -> BatchHandler:
    """Build a batch handler for an ``operator`` whose state is one reading per sensor.

    The state is the reading with the highest ``remember_highest``. The operator must preserve its
    input columns, and ``emit`` receives its output rows for the new readings.
    """
    state_table = SnapshotTable(spark, state_path, READING_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings = _union_state_and_batch(state_table.read(before=batch_id), batch)
        run_concurrently(
            batch.sparkSession,
            lambda: emit(operator(readings).where("is_new"), batch_id),
            lambda: state_table.write(
                get_latest_per_key(readings, ["sensor_id"], remember_highest), batch_id
            ),
        )

    return process_batch


def with_count_window_state(
    spark: SparkSession,
    state_path: str,
    windows: Mapping[str, CountWindows],
    emit: BatchHandler,
) -> BatchHandler:
    """Build a batch handler for `with_count_windows`, with state sized to the largest window.

    Batches are read several times without being materialized, so they should be cached.
    """
    state_table = SnapshotTable(spark, state_path, _TAIL_SCHEMA)
    max_window_size = max(window.size for window in windows.values())
    recency_rank = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("reading_no"))
    )
    n_skipped = F.expr(f"IF(age = {max_window_size}, reading_no - 1, NULL)")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings = _union_state_and_batch(
            state_table.read(before=batch_id),
            batch.select("seq", "sensor_id", "temperature"),
        )
        with cached(
            with_count_windows(readings, is_stored=True, **windows)
        ) as numbered:
            recent_readings = numbered.withColumn("age", recency_rank).where(
                f"age <= {max_window_size}"
            )
            # The first write populates the cache. Concurrent writes would each compute the windows.
            state_table.write(
                recent_readings.withColumn("n_skipped", n_skipped), batch_id
            )
            emit(numbered.where("is_new"), batch_id)

    return process_batch


def with_word_total_state(
    spark: SparkSession, state_path: str, emit: BatchHandler
) -> BatchHandler:
    """Build a batch handler for `compute_running_word_counts`, with per-word totals as state."""
    state_table = SnapshotTable(spark, state_path, "word string, n bigint")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        prev_totals = state_table.read(before=batch_id)
        counts = join_aggregate(
            compute_running_word_counts(lines),
            prev_totals.toDF("word", "had"),
            ["word"],
            "left",
        )
        totals = (
            count_words(lines)
            .union(prev_totals)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        run_concurrently(
            lines.sparkSession,
            lambda: emit(
                counts.withColumn("n", F.expr("n + coalesce(had, 0)")), batch_id
            ),
            lambda: state_table.write(totals, batch_id),
        )

    return process_batch


def _union_state_and_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    return batch.selectExpr("*", "true AS is_new").unionByName(
        state.selectExpr("*", "false AS is_new"), allowMissingColumns=True
    )
