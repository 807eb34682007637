"""Streams paired with their output tables. Each writes a row exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from heatline.functions.clock import is_calendar_time
from heatline.operators.keyed import get_latest_per_key
from heatline.sinks.locations import StoragePath
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.sources.lines import LineFormat, get_invalid_lines

# Called with a batch's rows and its batch ID. It may be called more than once for the same batch.
BatchHandler = Callable[[DataFrame, int], None]

MERGE_BATCHES_SETTING = "spark.heatline.batchesPerMerge"
MERGE_BATCHES_DEFAULT = 32


class AppendOutput:
    """A stream of final rows, appended to a directory by Spark's file sink."""

    def __init__(self, stream: DataFrame, path: str):
        self.stream = stream
        self.path = path

    def writer(self) -> DataStreamWriter:
        """Return the stream writer for the output table."""
        return self.stream.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            self.path
        )


class UpdateOutput:
    """A streaming aggregate, published as a changelog of the rows that each batch updated.

    A key's current row is the one with the highest batch ID. Open windows are included.

    The changelog is periodically compacted into the hidden ``_merged`` table, and `read` combines
    that snapshot with only the later batches. Compaction runs once those exceed the snapshot in
    size, so its cost scales with the number of changes, and read cost with the number of keys.
    """

    def __init__(self, stream: DataFrame, path: str, keys: list[str]):
        self.stream = stream
        self.keys = keys
        spark = stream.sparkSession
        self.changes = BatchLog(spark, path, stream.schema)
        self.merged = SnapshotTable(
            spark, f"{path}/_merged", stream.schema, versions_kept=2
        )
        self.merge_batches = int(
            spark.conf.get(MERGE_BATCHES_SETTING, str(MERGE_BATCHES_DEFAULT))
        )

    def writer(self) -> DataStreamWriter:
        """Return the stream writer for the output table."""
        return self.stream.writeStream.outputMode("update").foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        last_merged_id = self.merged.next_number() - 1
        snapshot = self.merged.read(before=last_merged_id + 1).withColumn(
            "batch", F.lit(last_merged_id)
        )
        return get_latest_rows(
            self.changes.read_after(last_merged_id).unionByName(snapshot), self.keys
        )

    def _append(self, updates: DataFrame, batch_id: int) -> None:
        self.changes.append(updates, batch_id)
        if (batch_id + 1) % self.merge_batches:
            return
        last_merged_id = self.merged.next_number() - 1
        unmerged_bytes = sum(
            map(self.changes.n_bytes, range(last_merged_id + 1, batch_id + 1))
        )
        if unmerged_bytes > self.merged.n_bytes(last_merged_id):
            self.merged.write(self.read(), batch_id)


def get_latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key in a changelog."""
    return get_latest_per_key(changes, keys, "batch").drop("batch")


def get_latest_rows_before_batch(
    changes: BatchLog, batch_id: int, keys: list[str], condition: str
) -> DataFrame:
    """Apply `get_latest_rows` to the changes before ``batch_id`` that match ``condition``."""
    prev_changes = changes.read_with_batch().where(F.col("batch") < batch_id)
    return get_latest_rows(prev_changes.where(condition), keys)


def quarantine_invalid_times(readings: DataFrame, output: str) -> DataStreamWriter:
    """Return a ``<output>/quarantine`` writer for readings whose times cannot be watermarked."""
    rejected = readings.where(~is_calendar_time(F.col("ts_ms")))
    with_outcome = rejected.withColumn("outcome", F.lit("time_out_of_range"))
    return AppendOutput(with_outcome, f"{output}/quarantine").writer()


def quarantine_invalid_lines(
    lines: DataFrame, line_format: LineFormat, output: str, keep_blank: bool = True
) -> DataStreamWriter:
    """Return a stream writer that appends invalid lines to ``<output>/quarantine``."""
    rejected = get_invalid_lines(
        lines if keep_blank else lines.where("line != ''"), line_format
    )
    return AppendOutput(rejected, f"{output}/quarantine").writer()


def read_state_store(spark: SparkSession, query_checkpoint: str) -> DataFrame | None:
    """Return a stopped query's ``key`` and ``value`` state rows, or None if no batch was committed.

    In append mode these are the windows that the watermark has not closed. ``value`` holds their
    partial aggregates, named after the aggregate functions, such as ``count`` and ``sum``.
    """
    if not StoragePath(spark, f"{query_checkpoint}/commits").names():
        return None
    return spark.read.format("statestore").load(query_checkpoint)
