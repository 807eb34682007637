"""Window totals with a per-event watermark, independent of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators.lateness import (
    WatermarkPolicy,
    merge_events_into_totals,
    flag_late_events,
    is_window_closed,
)
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import FINAL_BATCH, BatchLog, SnapshotTable

WINDOW_TOTALS_SCHEMA = (
    "event_key string, start_ms bigint, n bigint, ts_sum decimal(38, 0)"
)


class ExactWindowSink:
    """Appends each window when it closes, and checkpoints open windows and event-time progress."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        policy: WatermarkPolicy,
        window_ms: int,
    ):
        self.closed = BatchLog(spark, f"{output}/windows", WINDOW_TOTALS_SCHEMA)
        self.open = SnapshotTable(
            spark, f"{checkpoint}/open_windows", WINDOW_TOTALS_SCHEMA
        )
        self.policy = policy
        self.window_ms = window_ms

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of events to the window totals. Batches must be in ``seq`` order."""
        spark = batch.sparkSession
        prev_totals = self.open.read(before=batch_id)
        prev_max_time_ms = self.open.marks(before=batch_id).get("front_ms")
        max_time_expr = F.greatest(
            F.max(self.policy.advancing_time()), F.lit(prev_max_time_ms)
        )
        with cached(batch.select("seq", "event_key", "ts_ms")) as events:
            max_time_ms, flagged = run_concurrently(
                spark,
                lambda: events.agg(max_time_expr).first()[0],
                lambda: flag_late_events(
                    events, self.policy, self.window_ms, prev_max_time_ms
                ),
            )
            watermark = F.lit(max_time_ms).cast("bigint") - self.policy.delay_ms
            is_closed = is_window_closed(F.col("start_ms"), self.window_ms, watermark)
            closed_windows = self._totals(
                flagged.where("NOT is_late"), prev_totals
            ).where(is_closed)
            # A window that is still open cannot have late events, so its events need no sorting.
            open_windows = self._totals(events, prev_totals).where(~is_closed)
            run_concurrently(
                spark,
                lambda: self.closed.append(closed_windows, batch_id),
                lambda: self.open.write(
                    open_windows, batch_id, {"front_ms": max_time_ms}
                ),
            )

    def finish(self) -> None:
        """Close the remaining windows at the end of the input."""
        self.closed.append(self.open.read(), FINAL_BATCH)

    def _totals(self, events: DataFrame, prev_totals: DataFrame) -> DataFrame:
        return merge_events_into_totals(prev_totals, events, self.window_ms)
