"""Tumbling and sliding time windows, and count-based windows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import floor_to_interval, is_calendar_time
from heatline.operators.fields import SENSOR, ColumnNames
from heatline.operators.rolling import order_by_arrival
from heatline.operators.sequences import Sequences, total

SUM_DECIMALS = 6


@dataclass(frozen=True)
class TimeWindows:
    """Time windows ``[start_ms, start_ms + size_ms)`` that start at multiples of ``slide_ms``.

    Omit ``slide_ms`` for tumbling windows. On a stream, a window closes and its state is evicted
    once a row's event time is ``lateness_ms`` past the window end. Without ``lateness_ms``, windows
    stay open and no rows are considered late.
    """

    size_ms: int
    slide_ms: int | None = None
    lateness_ms: int | None = None

    def __post_init__(self):
        if self.size_ms <= 0 or self.step_ms <= 0:
            raise ValueError("Window size and slide must be positive.")

    @property
    def step_ms(self) -> int:
        """The interval between consecutive window starts."""
        return self.size_ms if self.slide_ms is None else self.slide_ms

    def assign(self, df: DataFrame, time: Column) -> DataFrame:
        """Emit each row once per window containing ``time``, with that window's ``start_ms``."""
        last_start = floor_to_interval(time, self.step_ms)
        if self.step_ms == self.size_ms:
            return df.withColumn("start_ms", last_start)
        steps_back = F.expr(
            f"explode(sequence(0L, {math.ceil(self.size_ms / self.step_ms) - 1}))"
        )
        start = F.try_subtract(last_start, F.col("_back") * self.step_ms)
        candidates = df.withColumn("_back", steps_back).withColumn("start_ms", start)
        return candidates.where(time - F.col("start_ms") < self.size_ms).drop("_back")

    def aggregate(
        self, df: DataFrame, keys: list[str], time: Column, **aggregations: Column
    ) -> DataFrame:
        """Return ``keys``, ``start_ms`` and the ``aggregations`` for each non-empty window."""
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        if self.lateness_ms is None or not df.isStreaming:
            return self.assign(df, time).groupBy(*keys, "start_ms").agg(*agg_exprs)
        window = F.window(
            "event_time", format_interval(self.size_ms), format_interval(self.step_ms)
        )
        aggregated = (
            with_watermark(df, time, self.lateness_ms)
            .groupBy(*keys, window)
            .agg(*agg_exprs)
        )
        return aggregated.select(
            *keys, F.unix_millis("window.start").alias("start_ms"), *aggregations
        )


def format_interval(ms: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{ms} milliseconds"


def with_watermark(df: DataFrame, time: Column, lateness_ms: int) -> DataFrame:
    """Add an ``event_time`` column with a watermark delay of ``lateness_ms``.

    Rows with out-of-range timestamps are dropped, as they would overflow or make all subsequent
    rows late. Jobs whose input may contain them retain them with
    `streaming.outputs.quarantine_invalid_times`.
    """
    timestamped = df.where(is_calendar_time(time)).withColumn(
        "event_time", F.timestamp_millis(time)
    )
    return timestamped.withWatermark("event_time", format_interval(lateness_ms))


def compute_window_minima(
    readings: DataFrame, windows: TimeWindows, time: Column, last_of: str | None = None
) -> DataFrame:
    """Compute the row count ``n`` and ``min_temperature`` per sensor and window.

    If ``last_of`` names a column, also return its last value in arrival order as ``last_<column>``.
    """
    aggregations = {"n": F.count("*"), "min_temperature": F.min("temperature")}
    if last_of:
        aggregations[f"last_{last_of}"] = F.max_by(last_of, "seq")
    return windows.aggregate(readings, ["sensor_id"], time, **aggregations)


def finalize_probe_record(windows: DataFrame) -> DataFrame:
    """Round the sum and add ``reduced_ms``: the first-arriving reading's time plus ``n - 1``."""
    output_columns = {
        "temperature_sum": F.round("temperature_sum", SUM_DECIMALS),
        "reduced_ms": F.expr("first_ms + n - 1"),
    }
    return windows.withColumns(output_columns).drop("first_ms")


def aggregate_probe_windows(readings: DataFrame, windows: TimeWindows) -> DataFrame:
    """Compute ``n``, ``temperature_sum`` and ``reduced_ms`` per probe and event-time window."""
    aggregated = windows.aggregate(
        readings,
        ["probe_id"],
        F.col("ts_ms"),
        n=F.count("*"),
        temperature_sum=F.sum("temperature"),
        first_ms=F.min_by("ts_ms", "seq"),
    )
    return finalize_probe_record(aggregated)


def summarise_minima(
    readings: DataFrame, periods: TimeWindows, base_ms: int
) -> DataFrame:
    """Compute ``n`` and the count, min and max of the base-window minima per sensor and period.

    Base windows are pivoted into their period's row, so only one aggregation is needed. A streaming
    query can then emit periods that are still open, and keeps one state row for each.
    """
    n_slots, remainder = divmod(periods.size_ms, base_ms)
    if remainder or n_slots < 2 or periods.slide_ms:
        raise ValueError("Periods must tumble and hold a whole number of base windows.")
    with_slot = readings.withColumn(
        "slot", F.expr(f"pmod(ts_ms, {periods.size_ms}) DIV {base_ms}")
    )
    minima_sql = ", ".join(
        f"min(IF(slot = {slot}, temperature, NULL))" for slot in range(n_slots)
    )
    summary = periods.aggregate(
        with_slot,
        ["sensor_id"],
        F.col("ts_ms"),
        n=F.count("*"),
        minima=F.expr(f"array({minima_sql})"),
    )
    return summary.selectExpr(
        "sensor_id",
        "start_ms",
        "n",
        "CAST(size(array_compact(minima)) AS bigint) AS n_windows",
        "array_min(minima) AS min_temperature",
        "array_max(minima) AS highest_min",
    )


def roll_up_minima(periods: DataFrame, size_ms: int) -> DataFrame:
    """Roll up the output of `summarise_minima` into longer periods."""
    return periods.groupBy(
        "sensor_id", floor_to_interval(F.col("start_ms"), size_ms).alias("start_ms")
    ).agg(
        F.sum("n").alias("n"),
        F.sum("n_windows").alias("n_windows"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("highest_min").alias("highest_min"),
    )


@dataclass(frozen=True)
class CountWindows:
    """Count-based windows over a sensor's last ``size`` readings, emitted every ``slide`` readings.

    Initial windows may hold fewer readings. ``measure`` is a SQL expression template with
    aggregates of ``{value}``, each followed by ``OVER ({frame})``.
    """

    size: int
    slide: int
    measure: str

    def __post_init__(self):
        if self.size <= 0 or self.slide <= 0:
            raise ValueError("Window size and slide must be positive.")

    @classmethod
    def minimum(cls, size: int) -> CountWindows:
        """Create tumbling windows for the minimum of each complete group of ``size`` readings."""
        return cls(size, size, "min({value}) OVER ({frame})")

    @classmethod
    def rounded_sum(cls, size: int, slide: int) -> CountWindows:
        """Create windows for the sum, rounded to mask order-dependent floating-point error."""
        return cls(
            size, slide, f"round(sum({{value}}) OVER ({{frame}}), {SUM_DECIMALS})"
        )

    def ends_here(self) -> Column:
        """Return a predicate for the rows of `with_count_windows` that end one of these windows."""
        return F.col("reading_no") % self.slide == 0


def add_count_windows(
    sequences: Sequences,
    windows: Mapping[str, CountWindows],
    fields: ColumnNames = SENSOR,
) -> Sequences:
    """Add ``reading_no``, plus each trailing window's aggregate and ``<name>_first_<order>``.

    If the readings are the tail of a longer history, the ``n_skipped`` column on a sensor's first
    row gives the number of earlier readings.
    """
    window_exprs = {}
    for name, window in windows.items():
        frame = f"{{window}} ROWS {window.size - 1} PRECEDING"
        window_exprs[name] = window.measure.format(frame=frame, value=fields.value)
        window_exprs[f"{name}_first_{fields.order}"] = (
            f"min({fields.order}) OVER ({frame})"
        )
    lookback = max(window.size for window in windows.values())
    increment = (
        "1 + coalesce(n_skipped, 0)"
        if "n_skipped" in sequences.blocked.columns
        else "1"
    )
    return sequences.looking_back(lookback, **window_exprs).running(
        reading_no=total(increment)
    )


def with_count_windows(
    readings: DataFrame,
    fields: ColumnNames = SENSOR,
    is_stored: bool = False,
    **windows: CountWindows,
) -> DataFrame:
    """Order each sensor's readings with `order_by_arrival` and apply `add_count_windows`."""
    sequences = order_by_arrival(readings, fields, is_stored)
    return add_count_windows(sequences, windows, fields).rows.drop("n_skipped")
