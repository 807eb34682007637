"""User-defined handlers with keyed state and event-time timers, backed by Spark's state store.

Handlers are plain Python, so they are not called per row. Each task first pre-aggregates its rows
into *runs*, one per key and short time bucket. The handler's cost is then the same whether a sensor
sends two readings a minute or a million.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    TimerValues,
    ValueState,
)
from pyspark.sql.types import StructType

from heatline.functions.clock import floor_to_interval
from heatline.session import register_module_by_value

register_module_by_value(__name__)

_READING_FIELD_TYPES = {"at_us": "bigint", "seq": "bigint", "value": "double"}
_BOUNDARY_FIELDS = [
    (name, agg) for agg in ("first", "last") for name in _READING_FIELD_TYPES
]


class ReadingRun(NamedTuple):
    """Summary of a key's consecutive readings within one time bucket of length ``run_ms``."""

    n: int
    first_ms: int
    first_value: float
    last_ms: int
    last_value: float


class TimerContext(NamedTuple):
    """A key, its ``state`` (with get, update and clear) and its mutable set of ``timers``."""

    key: object
    state: ValueState
    timers: set[int]


class TimerHandler(ABC):
    """Processes a key's readings and timers in event-time order, yielding output rows as tuples.

    A timer fires just before the first run, of any key, that starts after its expiry time. Timers
    set at least ``run_ms`` ahead therefore fire exactly as they would with per-row processing.
    """

    state_schema: str
    output_schema: str
    run_ms: int

    @abstractmethod
    def on_run(self, run: ReadingRun, context: TimerContext) -> Iterable[tuple]:
        """Process the key's next run of readings."""

    @abstractmethod
    def on_timer(self, time_ms: int, context: TimerContext) -> Iterable[tuple]:
        """Handle an expired timer, which has already been removed from ``context.timers``."""


class PresenceHandler(TimerHandler):
    """Emits ``online`` when a sensor starts reporting and ``offline`` after an idle timeout."""

    state_schema = "n_readings bigint, last_temperature double"
    output_schema = f"sensor_id string, change_ms bigint, status string, {state_schema}"

    def __init__(self, interval_ms: int):
        self.run_ms = self.interval_ms = interval_ms

    def on_run(self, run: ReadingRun, context: TimerContext) -> Iterable[tuple]:
        prev_count, _ = context.state.get() or (0, None)
        if not context.timers:
            yield context.key, run.first_ms, "online", prev_count + 1, run.first_value
        context.state.update((prev_count + run.n, run.last_value))
        context.timers.clear()
        context.timers.add(run.last_ms + self.interval_ms)

    def on_timer(self, time_ms: int, context: TimerContext) -> Iterable[tuple]:
        yield context.key, time_ms, "offline", *context.state.get()


def apply_timer_handler(
    readings: DataFrame,
    handler: TimerHandler,
    event_time: Column,
    key: str = "sensor_id",
    value: str = "temperature",
) -> DataFrame:
    """Apply ``handler`` to readings ordered by ``event_time``, then ``seq``, and stream its output.

    ``event_time`` is a timestamp column, and batches must arrive in that order. Spark drops runs
    that are behind the watermark set by earlier batches.
    """
    projected = readings.select(
        F.col(key).alias("key"),
        floor_to_interval(F.unix_millis(event_time), handler.run_ms).alias("stretch"),
        F.unix_micros(event_time).alias("at_us"),
        "seq",
        F.col(value).cast("double").alias("value"),
    )
    boundary_ddl = ", ".join(
        f"{name}_{agg} {_READING_FIELD_TYPES[name]}" for name, agg in _BOUNDARY_FIELDS
    )
    schema = f"key {dict(projected.dtypes)['key']}, stretch bigint, seq_count bigint, {boundary_ddl}"
    partial_runs = projected.mapInArrow(_aggregate_partial_runs, schema)
    timestamped_runs = partial_runs.withColumn("at", F.timestamp_micros("at_us_last"))
    # Spark fires a timer when the watermark reaches it, so a 1 ms delay fires it just after expiry.
    by_key = timestamped_runs.withWatermark("at", "1 millisecond").groupBy("key")
    return by_key.transformWithState(
        _EventTimeProcessor(handler),
        handler.output_schema,
        outputMode="append",
        timeMode="EventTime",
    )


def _aggregate_partial_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_table = pa.table(batch).sort_by(
            [("at_us", "ascending"), ("seq", "ascending")]
        )
        groups = sorted_table.group_by(["key", "stretch"], use_threads=False)
        yield from groups.aggregate([("seq", "count"), *_BOUNDARY_FIELDS]).to_batches()


class _EventTimeProcessor(StatefulProcessor):
    """Interleaves rows and timers by event time, since Spark delivers a batch's rows first."""

    def __init__(self, handler: TimerHandler):
        self.handler = handler
        self.names = StructType.fromDDL(handler.output_schema).names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("handler", self.handler.state_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        return self._advance(key[0], _merge_partial_runs(rows), None)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._advance(key[0], [], timerValues.getCurrentWatermarkInMs() + 1)

    def _advance(
        self, key: object, runs: list[ReadingRun], until_ms: int | None
    ) -> Iterator[Row]:
        registered_timers = set(self.handle.listTimers())
        context, output_rows = TimerContext(key, self.state, set(registered_timers)), []
        for run in runs:
            output_rows += self._fire(context, run.first_ms)
            output_rows += self.handler.on_run(run, context)
        if until_ms is not None:
            output_rows += self._fire(context, until_ms)
        for time_ms in registered_timers - context.timers:
            self.handle.deleteTimer(time_ms)
        for time_ms in context.timers - registered_timers:
            self.handle.registerTimer(time_ms)
        return (Row(**dict(zip(self.names, row))) for row in output_rows)

    def _fire(self, context: TimerContext, before_ms: int) -> Iterator[tuple]:
        while (time_ms := min(context.timers, default=before_ms)) < before_ms:
            context.timers.remove(time_ms)
            yield from self.handler.on_timer(time_ms, context)


def _merge_partial_runs(partial_runs: Iterator[Row]) -> list[ReadingRun]:
    """Merge partial aggregates from different tasks into one run per time bucket."""
    merged = {}
    for partial in partial_runs:
        first = partial.at_us_first, partial.seq_first, partial.value_first
        last = partial.at_us_last, partial.seq_last, partial.value_last
        n, earliest, latest = merged.get(partial.stretch, (0, first, last))
        merged[partial.stretch] = (
            n + partial.seq_count,
            min(earliest, first),
            max(latest, last),
        )
    return [
        ReadingRun(n, first[0] // 1000, first[2], last[0] // 1000, last[2])
        for _, (n, first, last) in sorted(merged.items())
    ]
