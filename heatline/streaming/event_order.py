"""Buffer readings until their event-time order is final."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.clock import arrival_ms
from heatline.operators.sequences import Sequences, highest
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import FINAL_BATCH, BatchLog
from heatline.sources.tables import READING_SCHEMA


@dataclass(frozen=True)
class ReleasedBatch:
    """All readings with event times in ``[since_ms, until_ms)``. None means unbounded."""

    readings: DataFrame
    since_ms: int | None
    until_ms: int | None
    # Whether the readings are cached and therefore cheap to reread.
    is_cached: bool = False

    def covers(self, time_column: str) -> Column:
        """Return a predicate for whether ``time_column`` is within this batch's time range."""
        lower = "true" if self.since_ms is None else f"{time_column} >= {self.since_ms}"
        upper = "true" if self.until_ms is None else f"{time_column} < {self.until_ms}"
        return F.expr(f"{lower} AND {upper}")


# Called with a released batch and its batch ID.
ReleaseHandler = Callable[[ReleasedBatch, int], None]


class EventTimeBuffer:
    """Buffers incoming readings and releases them to a rule as the watermark passes them.

    The watermark is updated per reading and lags the maximum event time by ``lateness_ms``.
    Readings that arrive behind it go to the ``late`` table, regardless of batch boundaries. Without
    ``lateness_ms``, no reading is late and all are buffered until the end of the input. With
    ``cap_at_arrival``, event times are capped at arrival time when advancing the watermark.

    A batch that releases readings rewrites all those still pending, and the next batch retires the
    directories they were read from.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        rule: ReleaseHandler,
        lateness_ms: int | None,
        cap_at_arrival: bool,
    ):
        self.held = BatchLog(spark, f"{checkpoint}/held_readings", READING_SCHEMA)
        self.late = BatchLog(spark, f"{output}/late", READING_SCHEMA)
        self.rule = rule
        self.lateness_ms = lateness_ms
        self.stamp = (
            F.least("ts_ms", arrival_ms()) if cap_at_arrival else F.col("ts_ms")
        )

    def admit(self, batch: DataFrame, batch_id: int) -> None:
        """Buffer a cached or materialized batch of readings. Batches must be in ``seq`` order."""
        if self.held.has(FINAL_BATCH):
            # Retrying a batch after the buffer has been drained is a no-op.
            if batch_id > self.held.marks()["last_batch"]:
                raise RuntimeError(
                    f"{self.held.root.path} was closed at the end of its input."
                )
            return
        metadata = self.held.marks(before=batch_id)
        prev_watermark = metadata.get("watermark_ms")
        pending_ids = metadata.get("waiting", [])
        for released_id in metadata.get("released", []):
            self.held.retire(released_id)
        if self.lateness_ms is None:
            self.held.append(batch, batch_id, {"waiting": [*pending_ids, batch_id]})
            return

        candidate_watermark = F.try_subtract(self.stamp, F.lit(self.lateness_ms)).alias(
            "reach"
        )
        candidates = batch.select(*self.held.schema.names, candidate_watermark)
        preceding_max = highest("reach", inclusive=False)
        watermark, ordered = run_concurrently(
            batch.sparkSession,
            lambda: candidates.agg(
                F.greatest(F.max("reach"), F.lit(prev_watermark))
            ).first()[0],
            lambda: Sequences.of(candidates, [], ["seq"], is_stored=True)
            .running(met=preceding_max)
            .rows,
        )
        incoming = ordered.withColumn(
            "met", F.greatest("met", F.lit(prev_watermark))
        ).drop("reach")
        # Already buffered readings get a null watermark (`met`), so they are never marked late.
        combined = incoming.unionByName(
            self.held.read_batches(pending_ids), allowMissingColumns=True
        )
        with cached(combined) as watermarked:
            # The first write populates the cache. Concurrent readers would each sort the batch.
            self.late.append(watermarked.where("ts_ms < met"), batch_id)
            readings = watermarked.where("met IS NULL OR ts_ms >= met").drop("met")
            is_due = (F.col("ts_ms") < F.lit(watermark)).eqNullSafe(True)
            metadata = {
                "watermark_ms": watermark,
                "waiting": [batch_id],
                "released": pending_ids,
            }
            released_batch = ReleasedBatch(
                readings.where(is_due), prev_watermark, watermark, is_cached=True
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.held.append(readings.where(~is_due), batch_id, metadata),
                lambda: watermark == prev_watermark
                or self.rule(released_batch, batch_id),
            )

    def drain(self) -> None:
        """Flush all remaining readings at the end of the input and close the buffer."""
        metadata = self.held.marks(before=FINAL_BATCH)
        pending_ids = metadata.get("waiting", [])
        if not self.held.has(FINAL_BATCH):
            self.held.close()
            readings = self.held.read_batches(pending_ids)
            self.rule(
                ReleasedBatch(readings, metadata.get("watermark_ms"), None), FINAL_BATCH
            )
            self.held.note(FINAL_BATCH, {"last_batch": max(pending_ids, default=-1)})
        for released_id in pending_ids + metadata.get("released", []):
            self.held.retire(released_id)
