"""User-defined streaming reductions per key, per time window and per count window."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import floor_to_interval, utc_day
from heatline.operators.fields import ColumnNames
from heatline.operators.keyed import join_aggregate
from heatline.operators.reductions import Reduction, fold_in_order
from heatline.operators.rolling import order_by_arrival
from heatline.operators.sequences import BLOCK_COLUMN, highest, running_count
from heatline.operators.time_ranges import TimeRanges
from heatline.scratch import materialize
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.streaming.outputs import get_latest_rows, get_latest_rows_before_batch


class GroupReductionSink:
    """Appends each batch's updated groups to a changelog, where a group's latest row is current.

    Each key's overall aggregate and incomplete count window are kept as state for the next batch.
    A time window of any age may still be updated, so it is looked up in the changelog by time.
    """

    def __init__(
        self,
        df: DataFrame,
        output: str,
        checkpoint: str,
        reduction: Reduction,
        fields: ColumnNames,
        window_ms: int,
        group_size: int,
    ):
        self.reduction, self.fields = reduction, fields
        self.window_start = floor_to_interval(F.col(fields.time), window_ms)
        self.group_size = group_size
        self.is_partial = F.expr(f"scope = 'count' AND n < {group_size}")
        self.keys = ["scope", fields.key, "window_id"]
        template = self._parts(
            df.selectExpr("*", "0L AS _place", "0L AS _before")
        ).drop("place")
        self.changes = BatchLog(df.sparkSession, f"{output}/records", template.schema)
        self.unfinished = SnapshotTable(
            df.sparkSession, f"{checkpoint}/unfinished", template.schema
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the aggregates. Its rows must follow those of all earlier batches."""
        state = self.unfinished.read(before=batch_id)
        numbered, time_ranges = self._number(batch, state)
        time_filter = f"scope = 'time' AND ({time_ranges.hold('window_id')})"
        existing = get_latest_rows_before_batch(
            self.changes, batch_id, self.keys, time_filter
        )
        reduced = fold_in_order(
            self._parts(numbered), self.keys, self.reduction, earlier=existing
        )
        with (
            cached(reduced.where("place > 0")) as windows,
            cached(self._continued(state, windows)) as merged_state,
        ):
            # The first write populates the caches. Concurrent writes would each reduce the batch.
            is_open = self.is_partial | (F.col("scope") == "key")
            self.unfinished.write(merged_state.where(is_open), batch_id)
            updates = windows.unionByName(merged_state.where("place > 0"))
            self.changes.append(updates.where(~self.is_partial), batch_id)

    def read(self) -> DataFrame:
        """Return each group's ``scope``, key, ``window_id``, ``n`` and aggregate fields."""
        changes = self.changes.read_with_batch()
        # A count window is written once, when it is complete, so it needs no deduplication.
        count_windows = changes.where("scope = 'count'").drop("batch")
        latest = get_latest_rows(
            changes.where("scope != 'count'"), self.keys
        ).unionByName(count_windows)
        return latest.select(*self.keys, "n", "record.*")

    def _number(
        self, batch: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, TimeRanges]:
        """Return the rows with a row number ``_place`` and offset ``_before``, and their time ranges.

        An existing key gets its offset from a prepended seed row representing its last previous row.
        Joining the offset to every row would add a shuffle and send a hot key to a single task.
        """
        key = self.fields.key
        order_column = self.fields.order
        window_start = self.window_start
        ordered = order_by_arrival(batch, self.fields)
        min_position_aggs = [
            F.min(name).alias(name) for name in (BLOCK_COLUMN, order_column)
        ]
        daily_stats = ordered.blocked.groupBy(
            key, utc_day(window_start).alias("_day")
        ).agg(
            *min_position_aggs,
            F.min(window_start).alias("_first"),
            F.max(window_start).alias("_last"),
        )
        daily_ranges = materialize(daily_stats, "spans")
        endpoints = daily_ranges.selectExpr("explode(array(_first, _last)) AS start")

        offsets = state.where("scope = 'key'").selectExpr(key, "n - 1 AS _before")
        existing_keys = join_aggregate(
            daily_ranges.groupBy(key).agg(*min_position_aggs), offsets, [key]
        )
        seed_rows = existing_keys.withColumn(order_column, F.col(order_column) - 1)
        seeded = ordered.blocked.unionByName(seed_rows, allowMissingColumns=True)
        running_aggs = {"_place": running_count(), "_before": highest("_before")}
        numbered, time_ranges = run_concurrently(
            batch.sparkSession,
            lambda: replace(ordered, blocked=seeded).running(**running_aggs).rows,
            lambda: TimeRanges.covering(endpoints, "start"),
        )
        return numbered.where(F.isnotnull(self.fields.value)), time_ranges

    def _continued(self, state: DataFrame, windows: DataFrame) -> DataFrame:
        """Return each key's overall aggregate and the count windows that span batch boundaries.

        The batch's count windows cover each of its rows exactly once and in order, so the key's
        aggregate is computed from them instead of from the rows.
        """
        scopes = F.when(self.is_partial, F.lit(["key", "count"])).otherwise(
            F.lit(["key"])
        )
        exploded = windows.where("scope = 'count'").withColumn(
            "scope", F.explode(scopes)
        )
        partial_aggs = exploded.withColumn(
            "window_id", F.expr("IF(scope = 'key', 0, window_id)")
        )
        return fold_in_order(partial_aggs, self.keys, self.reduction, earlier=state)

    def _parts(self, numbered: DataFrame) -> DataFrame:
        window_ids = {
            "time": self.window_start,
            "count": F.expr(
                f"(coalesce(_before, 0) + _place - 1) DIV {self.group_size} + 1"
            ),
        }
        groups = [
            F.struct(F.lit(scope).alias("scope"), window_id.alias("window_id"))
            for scope, window_id in window_ids.items()
        ]
        return numbered.select(
            F.inline(F.array(*groups)),
            self.fields.key,
            F.expr("1L AS n"),
            F.col("_place").alias("place"),
            self.reduction.start(F.col(self.fields.value)).alias("record"),
        )
