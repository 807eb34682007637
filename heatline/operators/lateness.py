"""Per-event watermarks and late event detection.

Spark's built-in watermark advances once per micro-batch, so what it drops depends on batch
boundaries. Here each event's watermark is derived from the maximum event time among earlier
arrivals, so the result depends only on the feed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import arrival_ms, floor_to_interval
from heatline.operators.rolling import order_by_arrival
from heatline.operators.sequences import Sequences, highest, lowest
from heatline.scratch import materialize


@dataclass(frozen=True)
class WatermarkPolicy:
    """A watermark at max event time minus ``delay_ms``, advanced only by key ``marker`` if set."""

    delay_ms: int
    marker: str | None = None

    def advancing_time(self) -> Column:
        """Return the event time if the event can advance the watermark, otherwise null."""
        if self.marker is None:
            return F.col("ts_ms")
        return F.when(F.col("event_key") == self.marker, F.col("ts_ms"))


# The standard policies: their delays in milliseconds, and the key of the marker events.
ASCENDING = WatermarkPolicy(0)
SOURCE = WatermarkPolicy(1_000)
PERIODIC = WatermarkPolicy(60_000)
BOUNDED = WatermarkPolicy(5_000_000)
PUNCTUATED = WatermarkPolicy(1_000, marker="A")

POLICIES = {
    "ascending": ASCENDING,
    "source": SOURCE,
    "periodic": PERIODIC,
    "bounded": BOUNDED,
    "punctuated": PUNCTUATED,
}


def is_window_closed(start_ms: Column, window_ms: int, watermark_ms: Column) -> Column:
    """Return whether a window ends at or before the watermark; false if the watermark is null."""
    return F.coalesce(
        start_ms <= F.try_subtract(watermark_ms, F.lit(window_ms)), F.lit(False)
    )


def flag_late_events(
    events: DataFrame,
    policy: WatermarkPolicy,
    window_ms: int,
    prior_max_ts_ms: int | None = None,
) -> DataFrame:
    """Add each event's ``watermark_ms`` on arrival, and ``is_late`` if its window had closed.

    When resuming a feed, ``prior_max_ts_ms`` is the maximum event time before these events.
    """
    df = _with_max_event_times(events, {"_front": policy})
    return _with_late_flag(
        df, F.greatest("_front", F.lit(prior_max_ts_ms)) - policy.delay_ms, window_ms
    )


def flag_late_per_sensor(
    readings: DataFrame, delay_ms: int, window_ms: int
) -> DataFrame:
    """Like `flag_late_events`, but with a watermark per sensor to isolate clock skew."""
    max_event_time = highest("ts_ms", inclusive=False)
    df = order_by_arrival(readings).running(_front=max_event_time).rows
    return _with_late_flag(df, F.try_subtract("_front", F.lit(delay_ms)), window_ms)


def build_time_sum_aggregates(window_ms: int) -> dict[str, Column]:
    """Build mergeable aggregates for a window's ``n`` and ``ts_sum``; see `finalize_time_sums`."""
    return {"n": F.count("*"), "offset_sum": F.sum(F.pmod("ts_ms", F.lit(window_ms)))}


def finalize_time_sums(windows: DataFrame) -> DataFrame:
    """Convert the sum of offsets from the window start to ``ts_sum``, the sum of timestamps.

    The result is a decimal because summing a few million epoch timestamps overflows 64 bits.
    """
    ts_sum = F.expr("CAST(n AS decimal(38, 0)) * start_ms + offset_sum")
    return windows.withColumn("ts_sum", ts_sum).drop("offset_sum")


def window_totals(events: DataFrame, window_ms: int) -> DataFrame:
    """Compute ``n`` and ``ts_sum`` per key and tumbling window."""
    window_start = floor_to_interval(F.col("ts_ms"), window_ms).alias("start_ms")
    aggregates = [
        aggregate.alias(name)
        for name, aggregate in build_time_sum_aggregates(window_ms).items()
    ]
    return finalize_time_sums(
        events.groupBy("event_key", window_start).agg(*aggregates)
    )


def merge_events_into_totals(
    totals: DataFrame, events: DataFrame, window_ms: int
) -> DataFrame:
    """Combine `window_totals` of ``events`` and `merge_totals` in one integer aggregation."""
    windowed = events.withColumn(
        "start_ms", floor_to_interval(F.col("ts_ms"), window_ms)
    )
    increments = windowed.selectExpr(
        "event_key", "start_ms", "1L AS n", "ts_ms - start_ms AS offset_sum"
    )
    offset_sum_sql = "bigint(ts_sum - CAST(n AS decimal(38, 0)) * start_ms)"
    partials = increments.union(
        totals.selectExpr("event_key", "start_ms", "n", offset_sum_sql)
    )
    sums = [F.sum(name).alias(name) for name in ("n", "offset_sum")]
    return finalize_time_sums(partials.groupBy("event_key", "start_ms").agg(*sums))


def merge_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Sum two `window_totals` results by key and window."""
    sums = [F.sum(name).alias(name) for name in ("n", "ts_sum")]
    return totals.unionByName(other_totals).groupBy("event_key", "start_ms").agg(*sums)


def find_out_of_order_events(events: DataFrame, window_ms: int) -> DataFrame:
    """Return out-of-order events and whether the `ASCENDING` policy would drop them."""
    out_of_order = flag_late_events(events, ASCENDING, window_ms).where(
        "ts_ms < watermark_ms"
    )
    return out_of_order.selectExpr(
        "seq",
        "event_key",
        "ts_ms",
        "watermark_ms - ts_ms AS behind_ms",
        "is_late AS is_dropped",
    )


def compare_policies(
    events: DataFrame, policies: Mapping[str, WatermarkPolicy], window_ms: int
) -> DataFrame:
    """Count late events and windows that lose some or all of their events under each policy.

    All policies are evaluated in one pass over the ordered events.
    """
    # Policies that differ only in their delay share a max event time column.
    max_time_cols = {
        policy.marker: f"front_{i}" for i, policy in enumerate(policies.values())
    }
    df = _with_max_event_times(
        events, {max_time_cols[policy.marker]: policy for policy in policies.values()}
    )
    watermarks = [
        F.col(max_time_cols[policy.marker]) - policy.delay_ms
        for policy in policies.values()
    ]
    late_counts = [
        F.count_if(is_window_closed(F.col("start_ms"), window_ms, watermark)).alias(
            f"late_{i}"
        )
        for i, watermark in enumerate(watermarks)
    ]
    windowed = df.withColumn("start_ms", floor_to_interval(F.col("ts_ms"), window_ms))
    windows = windowed.groupBy("event_key", "start_ms").agg(
        F.expr("count(*) AS n"), *late_counts
    )
    reports = [
        F.struct(
            F.lit(name).alias("policy"),
            F.expr("coalesce(sum(n), 0) AS n_events"),
            F.expr(f"coalesce(sum(late_{i}), 0) AS n_late"),
            F.expr(f"count_if(late_{i} > 0) AS n_windows_hit"),
            F.expr(f"count_if(late_{i} = n) AS n_windows_lost"),
        )
        for i, name in enumerate(policies)
    ]
    return windows.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def find_window_closing_events(
    events: DataFrame, delay_ms: int, window_ms: int
) -> DataFrame:
    """Return each window's closing event, closing latency, and on-time and late event counts."""
    # Each event emits two entries: one counted in its own window, and one for the latest window it
    # could close. A running minimum propagates the second to all earlier windows.
    count_entry = F.struct(
        floor_to_interval(F.col("ts_ms"), window_ms).alias("start_ms"),
        "is_late",
        F.expr("NULL AS closer"),
    )
    closing_entry = F.struct(
        floor_to_interval(F.col("ts_ms") - (delay_ms + window_ms), window_ms).alias(
            "start_ms"
        ),
        F.expr("NULL AS is_late"),
        F.expr("seq AS closer"),
    )
    flagged = flag_late_events(events, WatermarkPolicy(delay_ms), window_ms)
    entries = flagged.select(
        F.inline(F.array(count_entry, closing_entry)), arrival_ms().alias("arrived_ms")
    )
    windows = entries.groupBy("start_ms").agg(
        F.expr("count_if(NOT is_late) AS n_before"),
        F.expr("count_if(is_late) AS n_after"),
        F.expr("min(closer) AS seq"),
        F.expr("min_by(arrived_ms, closer) AS arrived_ms"),
        F.expr("-start_ms AS age"),
    )
    windows_desc = Sequences.of(
        materialize(windows, "windows"), [], ["age"], is_stored=True
    )
    with_closing_event = windows_desc.running(
        closer=lowest("IF(seq IS NULL, NULL, struct(seq, arrived_ms))")
    ).rows
    return with_closing_event.where("n_before + n_after > 0").selectExpr(
        "start_ms",
        "closer.seq AS closing_seq",
        f"closer.arrived_ms - (start_ms + {window_ms}) AS wait_ms",
        "n_before",
        "n_after",
    )


def _with_max_event_times(
    events: DataFrame, policies: Mapping[str, WatermarkPolicy]
) -> DataFrame:
    """Add a column per policy with the maximum eligible event time among earlier arrivals."""
    with_times = events.withColumns(
        {name: policy.advancing_time() for name, policy in policies.items()}
    )
    max_event_times = {name: highest(name, inclusive=False) for name in policies}
    return (
        Sequences.of(with_times, [], ["seq"], events.is_cached)
        .running(**max_event_times)
        .rows
    )


def _with_late_flag(df: DataFrame, watermark_ms: Column, window_ms: int) -> DataFrame:
    is_late = is_window_closed(
        floor_to_interval(F.col("ts_ms"), window_ms), window_ms, watermark_ms
    )
    return df.withColumns({"watermark_ms": watermark_ms, "is_late": is_late}).drop(
        "_front"
    )
