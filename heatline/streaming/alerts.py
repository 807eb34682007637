"""Streaming alert rules. Each alert is emitted once, by the batch that advances past its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators.rising import (
    find_fired_timers,
    build_timers,
    find_streak_alerts,
    with_direction,
    with_turn,
)
from heatline.operators.sessions import activity_cells, find_gaps
from heatline.scratch import short_lived_scratch
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.sources.tables import READING_SCHEMA
from heatline.sources.topic import MESSAGE_ORDER_COLUMNS
from heatline.streaming.event_order import ReleasedBatch
from heatline.streaming.outputs import BatchHandler


class StreakRule:
    """Applies the streak rule to released batches, keeping each sensor's last reading as state."""

    def __init__(
        self, spark: SparkSession, state_path: str, interval_ms: int, emit: BatchHandler
    ):
        turn_field = "turn struct<direction: int, ts_ms: bigint, temperature: double>"
        self.last_readings = SnapshotTable(
            spark, state_path, f"{READING_SCHEMA}, direction int, {turn_field}"
        )
        self.interval_ms = interval_ms
        self.emit = emit

    @short_lived_scratch()
    def apply(self, batch: ReleasedBatch, batch_id: int) -> None:
        """Emit the alerts due within the batch's time range."""
        state = self.last_readings.read(before=batch_id)
        readings = batch.readings.unionByName(state, allowMissingColumns=True)
        turns = with_turn(readings, is_stored=batch.is_cached)
        due_alerts = find_streak_alerts(turns, self.interval_ms).where(
            batch.covers("alert_ms")
        )
        if batch.until_ms is None:
            self.emit(due_alerts, batch_id)
            return
        with cached(turns):
            new_state = turns.where("next_ms IS NULL").withColumn(
                "direction", F.col("turn.direction")
            )
            # The first write populates the cache. Concurrent writes would each compute the turns.
            self.emit(due_alerts, batch_id)
            self.last_readings.write(new_state, batch_id)


class TimerRule:
    """Applies the timer rule to successive released batches.

    State covers one interval before the watermark: rises and falls whose timers may still be
    pending, and fired timers that may prevent their cancellation. It also holds each sensor's last
    reading.
    """

    def __init__(
        self, spark: SparkSession, state_path: str, interval_ms: int, emit: BatchHandler
    ):
        self.moves = SnapshotTable(
            spark, f"{state_path}/moves", f"{READING_SCHEMA}, direction int"
        )
        self.firings = SnapshotTable(
            spark, f"{state_path}/firings", "sensor_id string, alert_ms bigint"
        )
        self.interval_ms = interval_ms
        self.emit = emit

    @short_lived_scratch()
    def apply(self, batch: ReleasedBatch, batch_id: int) -> None:
        """Emit the alerts due within the batch's time range."""
        moves = self.moves.read(before=batch_id)
        firings = self.firings.read(before=batch_id)
        directions = with_direction(
            batch.readings.unionByName(moves, allowMissingColumns=True)
        )
        timers = build_timers(directions, self.interval_ms)
        fired_timers = find_fired_timers(
            timers.unionByName(firings, allowMissingColumns=True)
        )
        self.emit(fired_timers.where(batch.covers("alert_ms")), batch_id)
        if batch.until_ms is not None:
            self._remember(directions.rows, fired_timers, batch.until_ms, batch_id)

    def _remember(
        self,
        readings: DataFrame,
        fired_timers: DataFrame,
        watermark: int,
        batch_id: int,
    ) -> None:
        cutoff_ms = watermark - self.interval_ms
        recent = readings.withColumn(
            "direction", F.expr(f"IF(ts_ms >= {cutoff_ms}, direction, 0)")
        )
        self.moves.write(recent.where("direction != 0 OR next_ms IS NULL"), batch_id)
        self.firings.write(
            fired_timers.where(F.col("alert_ms").between(cutoff_ms, watermark - 1)),
            batch_id,
        )


class SilenceRule:
    """Applies the no-data rule to a topic, using message append time as the clock.

    Any message advances the clock, so a sensor need not report again for its alert to be emitted.
    State holds only the last message of each sensor that has not yet timed out. A message that
    predates an already reported gap cannot retract the alert, and goes to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_path: str,
        interval_ms: int,
        emit: BatchHandler,
    ):
        schema = (
            "sensor_id string, appended_at timestamp, msg_partition bigint, msg_offset bigint, "
            "ts_ms bigint, temperature double"
        )
        self.last_messages = SnapshotTable(spark, state_path, schema)
        self.late = BatchLog(spark, f"{output}/late", schema)
        self.interval_ms = interval_ms
        self.emit = emit

    @short_lived_scratch()
    def apply(
        self, messages: DataFrame, batch_id: int, batch_clock_ms: int | None
    ) -> None:
        """Emit ``sensor_id``, ``alert_ms`` and the last message's fields for each new gap."""
        appended_ms = F.unix_millis("appended_at")
        prev_clock_ms = self.last_messages.marks(before=batch_id).get("clock_ms")
        clock_ms = max(
            (ms for ms in (prev_clock_ms, batch_clock_ms) if ms is not None),
            default=None,
        )
        is_late = (appended_ms < F.lit(prev_clock_ms) - self.interval_ms).eqNullSafe(
            True
        )
        on_time = messages.where(~is_late).unionByName(
            self.last_messages.read(before=batch_id)
        )

        last_message = F.max(F.struct(*MESSAGE_ORDER_COLUMNS, "ts_ms", "temperature"))
        buckets = activity_cells(
            on_time, appended_ms, self.interval_ms, last=last_message
        )
        timeouts = find_gaps(buckets, self.interval_ms).selectExpr(
            "sensor_id", f"last_ms + {self.interval_ms} AS alert_ms", "last.*"
        )
        is_due = F.col("alert_ms") < F.lit(clock_ms)
        metadata = {"clock_ms": clock_ms}
        run_concurrently(
            messages.sparkSession,
            lambda: self.emit(timeouts.where(is_due), batch_id),
            lambda: self.late.append(messages.where(is_late), batch_id),
            lambda: self.last_messages.write(
                timeouts.where(~is_due), batch_id, metadata
            ),
        )
