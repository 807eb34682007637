"""Per-sensor sessionization and gap detection.

Readings are first bucketed into time cells as long as the session gap. No gap fits inside a cell,
so its readings can be pre-aggregated to their first and last timestamps before the shuffle,
regardless of volume. The cells are materialized, so the readings are scanned only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import MINUTE_MS, floor_to_interval, exceeds_gap_sql
from heatline.operators.fields import SENSOR, ColumnNames
from heatline.operators.sequences import (
    Sequences,
    next_row_value,
    highest,
    last_non_null,
    total,
)
from heatline.operators.time_ranges import TimeRanges
from heatline.scratch import materialize


def activity_cells(
    readings: DataFrame,
    time_col: Column,
    gap_ms: int,
    key: str = SENSOR.key,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``first_ms``, ``last_ms`` and ``aggregates`` per sensor and cell start ``cell_ms``."""
    if gap_ms <= 0:
        raise ValueError("The gap must be positive.")
    cells = readings.groupBy(
        floor_to_interval(time_col, gap_ms).alias("cell_ms"), key
    ).agg(
        F.min(time_col).alias("first_ms"),
        F.max(time_col).alias("last_ms"),
        *[agg.alias(name) for name, agg in aggregates.items()],
    )
    return materialize(cells, "activity-cells")


def with_next_reading_time(cells: DataFrame) -> DataFrame:
    """Add ``resumed_ms`` to each cell: the time of the sensor's next reading, or null if none."""
    ordered = Sequences.of(cells, ["sensor_id"], ["first_ms"], is_stored=True)
    return ordered.running(resumed_ms=next_row_value("first_ms")).rows


def find_gaps(cells: DataFrame, gap_ms: int) -> DataFrame:
    """Return cells followed by more than ``gap_ms`` of inactivity, with their ``resumed_ms``."""
    is_silent = (
        f"resumed_ms IS NULL OR {exceeds_gap_sql('last_ms', 'resumed_ms', gap_ms)}"
    )
    return with_next_reading_time(cells).where(is_silent)


def with_session_start(
    intervals: DataFrame, gap_ms: int, *tiebreakers: str, key: str = SENSOR.key
) -> DataFrame:
    """Add the session's ``start_ms`` to each ``[first_ms, last_ms]`` interval.

    ``is_alone`` flags an interval that is the only one in its session. Intervals may overlap;
    the ``tiebreakers`` columns order those with the same sensor and ``first_ms``.
    """
    with_neighbors = Sequences.of(
        intervals, [key], ["first_ms", *tiebreakers], is_stored=True
    ).running(
        _reached_ms=highest("last_ms", inclusive=False),
        _next_ms=next_row_value("first_ms"),
    )
    starts_session = (
        f"_reached_ms IS NULL OR {exceeds_gap_sql('_reached_ms', 'first_ms', gap_ms)}"
    )
    has_gap_after = (
        f"_next_ms IS NULL OR {exceeds_gap_sql('last_ms', '_next_ms', gap_ms)}"
    )
    is_alone = F.expr(starts_session) & F.expr(has_gap_after)
    sessionized = with_neighbors.running(
        start_ms=highest(f"IF({starts_session}, first_ms, NULL)")
    ).rows
    return sessionized.withColumn("is_alone", is_alone).drop("_reached_ms", "_next_ms")


def compute_session_changes(
    sessions: DataFrame, readings: DataFrame, day: int, gap_ms: int
) -> DataFrame:
    """Return the sessions added by a day's arrivals, plus superseded ones flagged ``is_removed``.

    A session has ``sensor_id``, ``start_ms``, ``end_ms`` (one gap after its last reading), ``n``,
    ``min_temperature`` and the ``arrival_days`` of its readings (epoch days, like ``day``).
    """
    cells = activity_cells(
        readings,
        F.col("ts_ms"),
        gap_ms,
        n=F.count("*"),
        min_temperature=F.min("temperature"),
    )
    # Extend by two gaps: one for the cell's length and one for the timeout after its last reading.
    affected_ranges = TimeRanges.covering(cells, "first_ms", today=day).extended(
        2 * gap_ms
    )
    stored_intervals = sessions.where(
        affected_ranges.overlap("start_ms", "end_ms")
    ).selectExpr(
        "* EXCEPT (start_ms, end_ms)",
        "start_ms AS first_ms",
        f"end_ms - {gap_ms} AS last_ms",
        "0 AS is_new",
    )
    new_intervals = cells.selectExpr(
        "* EXCEPT (cell_ms)", f"array({day}L) AS arrival_days", "1 AS is_new"
    )
    sessionized = with_session_start(
        new_intervals.unionByName(stored_intervals), gap_ms, "is_new"
    )
    # A superseded session is emitted twice: as part of the merged session, and as a removal.
    removal_flags_sql = "CASE WHEN is_new = 1 THEN array(false) WHEN NOT is_alone THEN array(false, true) END"
    change_rows = sessionized.withColumn(
        "is_removed", F.explode(F.expr(removal_flags_sql))
    )
    start_ms = F.expr("IF(is_removed, first_ms, start_ms) AS start_ms")
    return change_rows.groupBy("sensor_id", start_ms, "is_removed").agg(
        F.expr(f"try_add(max(last_ms), {gap_ms}) AS end_ms"),
        F.expr("sum(n) AS n"),
        F.expr("min(min_temperature) AS min_temperature"),
        F.expr(
            "array_sort(array_distinct(flatten(collect_set(arrival_days)))) AS arrival_days"
        ),
    )


def get_current_sessions(changes: DataFrame) -> DataFrame:
    """Return the sessions that remain after applying all `compute_session_changes` output.

    The join key includes ``n`` to distinguish versions of a session that gained readings.
    """
    added = changes.where("NOT is_removed")
    removed = changes.where("is_removed")
    return added.join(
        removed, ["sensor_id", "start_ms", "end_ms", "n"], "left_anti"
    ).select("sensor_id", "start_ms", "end_ms", "n", "min_temperature", "arrival_days")


def add_session_number(
    ordered: Sequences, gap_ms: int, fields: ColumnNames = SENSOR
) -> Sequences:
    """Add ``session_no`` to time-ordered rows, incrementing it after each gap."""
    with_previous_time = ordered.running(
        previous_ms=last_non_null(fields.time, inclusive=False)
    )
    starts_session = (
        f"previous_ms IS NULL OR {exceeds_gap_sql('previous_ms', fields.time, gap_ms)}"
    )
    return with_previous_time.running(session_no=total(f"IF({starts_session}, 1, 0)"))


def fit_session_trends(readings: DataFrame, gap_ms: int) -> DataFrame:
    """Fit a least-squares line per session: ``slope`` per minute, ``intercept`` at ``start_ms``.

    Central moments are computed per cell and then pooled. Times are relative to the cell and
    session starts, because squaring epoch milliseconds would lose too much precision.
    """
    offset = F.col("ts_ms") - floor_to_interval(F.col("ts_ms"), gap_ms)
    cells = activity_cells(
        readings,
        F.col("ts_ms"),
        gap_ms,
        n=F.count("*"),
        mean_offset=F.avg(offset),
        y=F.avg("temperature"),
        variance=F.var_pop(offset),
        covariance=F.covar_pop(offset, "temperature"),
    )
    sessionized = with_session_start(cells, gap_ms).withColumn(
        "x", F.expr("cell_ms - start_ms + mean_offset")
    )
    pooled_moments = sessionized.groupBy("sensor_id", "start_ms").agg(
        F.expr("sum(n) AS n"),
        F.expr("max(last_ms) AS last_ms"),
        F.expr("sum(n * x) / sum(n) AS x"),
        F.expr("sum(n * y) / sum(n) AS y"),
        F.expr("sum(n * (variance + x * x)) / sum(n) AS xx"),
        F.expr("sum(n * (covariance + x * y)) / sum(n) AS xy"),
    )
    slope_per_ms = F.expr(
        "IF(last_ms > start_ms, try_divide(xy - x * y, xx - x * x), NULL)"
    )
    return pooled_moments.withColumn("per_ms", slope_per_ms).selectExpr(
        "sensor_id",
        "start_ms",
        "n",
        f"per_ms * {MINUTE_MS} AS slope",
        "y - per_ms * x AS intercept",
    )
