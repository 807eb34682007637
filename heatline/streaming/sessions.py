"""Skew-resistant event-time sessionization of a probe stream.

Spark's session window state keeps all sessions of a key in one partition. This module stores open
sessions in a table instead and merges them with each batch's time buckets using
`sessions.with_session_start`, which splits a hot probe into blocks while keeping sessions that
cross block boundaries exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators.sessions import activity_cells, with_session_start
from heatline.operators.windows import finalize_probe_record
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import FINAL_BATCH, BatchLog, SnapshotTable

_READING_SCHEMA = "seq bigint, probe_id string, ts_ms bigint, temperature double"
_SPAN_SCHEMA = (
    "probe_id string, first_ms bigint, last_ms bigint, n bigint, temperature_sum double, "
    "opener_seq bigint, opener_ms bigint"
)
_SESSION_SCHEMA = (
    "probe_id string, start_ms bigint, end_ms bigint, n bigint, temperature_sum double, "
    "reduced_ms bigint"
)


class ProbeSessionSink:
    """Appends each session once the watermark has passed its end.

    After each batch, the watermark advances to the maximum event time minus ``lateness_ms``.
    Readings older than the watermark are written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        gap_ms: int,
        lateness_ms: int,
    ):
        self.closed = BatchLog(spark, f"{output}/sessions", _SESSION_SCHEMA)
        self.late = BatchLog(spark, f"{output}/late", _READING_SCHEMA)
        self.open = SnapshotTable(spark, f"{checkpoint}/open_sessions", _SPAN_SCHEMA)
        self.gap_ms = gap_ms
        self.lateness_ms = lateness_ms

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the open sessions."""
        spark = readings.sparkSession
        # Probe timestamps are never negative, so 0 is a safe initial watermark.
        prev_watermark = self.open.marks(before=batch_id).get("watermark_ms", 0)
        is_late = F.col("ts_ms") < prev_watermark
        watermark_expr = F.greatest(
            F.max("ts_ms") - self.lateness_ms, F.lit(prev_watermark)
        )
        (watermark, n_late), buckets = run_concurrently(
            spark,
            lambda: readings.agg(watermark_expr, F.count_if(is_late)).first(),
            lambda: self._cells(readings.where(~is_late)),
        )
        if n_late:
            self.late.append(readings.where(is_late), batch_id)
        is_closed = F.col("last_ms") + self.gap_ms < watermark
        metadata = {"watermark_ms": watermark}
        with cached(self._merged(buckets, self.open.read(before=batch_id))) as sessions:
            run_concurrently(
                spark,
                lambda: self.closed.append(
                    self._records(sessions.where(is_closed)), batch_id
                ),
                lambda: self.open.write(sessions.where(~is_closed), batch_id, metadata),
            )

    def finish(self) -> None:
        """Close the remaining sessions at the end of the input."""
        self.closed.append(self._records(self.open.read()), FINAL_BATCH)

    def _cells(self, readings: DataFrame) -> DataFrame:
        return activity_cells(
            readings,
            F.col("ts_ms"),
            self.gap_ms,
            key="probe_id",
            n=F.count("*"),
            temperature_sum=F.sum("temperature"),
            opener_seq=F.min("seq"),
            opener_ms=F.min_by("ts_ms", "seq"),
        ).drop("cell_ms")

    def _merged(self, buckets: DataFrame, open_sessions: DataFrame) -> DataFrame:
        new_spans = buckets.selectExpr("*", "1 AS is_new")
        spans = new_spans.unionByName(open_sessions.selectExpr("*", "0 AS is_new"))
        sessionized = with_session_start(spans, self.gap_ms, "is_new", key="probe_id")
        return sessionized.groupBy("probe_id", F.col("start_ms").alias("first_ms")).agg(
            F.expr("max(last_ms) AS last_ms"),
            F.expr("sum(n) AS n"),
            F.expr("sum(temperature_sum) AS temperature_sum"),
            F.expr("min(opener_seq) AS opener_seq"),
            F.expr("min_by(opener_ms, opener_seq) AS opener_ms"),
        )

    def _records(self, sessions: DataFrame) -> DataFrame:
        bounds = "first_ms AS start_ms", f"last_ms + {self.gap_ms} AS end_ms"
        aggregates = "n", "temperature_sum", "opener_ms AS first_ms"
        return finalize_probe_record(
            sessions.selectExpr("probe_id", *bounds, *aggregates)
        )
