"""Alerts on temperatures that keep rising.

Readings are processed in event-time order. Each is a rise, a fall or unchanged relative to the
previous value (0.0 for a sensor's first reading). A deadline is evaluated after readings with the
same timestamp and before any later ones. There are two rules:

* *streak*: the first rise after a fall alerts if no fall follows within the interval;
* *timer*: every rise sets its own timer, and a fall cancels only the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.operators.fields import SENSOR, ColumnNames
from heatline.operators.graphs import find_reachable_nodes
from heatline.operators.rolling import order_by_event_time
from heatline.operators.sequences import (
    Sequences,
    next_row_value,
    last_non_null,
    next_non_null,
)
from heatline.scratch import materialize

RISE, FALL = 1, -1

_DIRECTION_CHANGED_SQL = "direction != 0 AND NOT direction <=> last_move"


def add_direction(ordered: Sequences, fields: ColumnNames = SENSOR) -> Sequences:
    """Add each reading's ``direction`` (1, -1 or 0), ``previous_value`` and ``next_ms``.

    Readings carried over from an earlier batch keep their existing ``direction``.
    """
    with_neighbors = ordered.running(
        previous_value=last_non_null(fields.value, inclusive=False),
        next_ms=next_row_value(fields.time),
    )
    direction_sql = f"CAST(signum({fields.value} - coalesce(previous_value, 0)) AS int)"
    return with_neighbors.with_column(
        "direction", _coalesce_with_existing(ordered, "direction", direction_sql)
    )


def add_turning_point(ordered: Sequences, fields: ColumnNames = SENSOR) -> Sequences:
    """Apply `add_direction` and add ``turn``, the reading at which the direction last changed.

    ``turn`` is a struct of that reading's ``direction``, time and value. A sensor's last row holds
    all the state that a later batch needs to resume.
    """
    last_direction = last_non_null(
        "IF(direction = 0, NULL, direction)", inclusive=False
    )
    directions = add_direction(ordered, fields).running(last_move=last_direction)
    turning_point_sql = f"IF({_DIRECTION_CHANGED_SQL}, struct(direction, {fields.time}, {fields.value}), NULL)"
    return directions.running(
        turn=last_non_null(_coalesce_with_existing(ordered, "turn", turning_point_sql))
    )


def add_streak_alert(
    ordered: Sequences, interval_ms: int, fields: ColumnNames = SENSOR
) -> Sequences:
    """Add ``alert_ms`` to `add_turning_point` output, set on rises that trigger a streak alert."""
    with_next_fall = ordered.running(
        fall_ms=next_non_null(f"IF(direction = {FALL}, {fields.time}, NULL)")
    )
    due_sql = f"try_add({fields.time}, {interval_ms})"
    triggers_alert = f"{_DIRECTION_CHANGED_SQL} AND direction = {RISE} AND (fall_ms IS NULL OR fall_ms > {due_sql})"
    return with_next_fall.with_column(
        "alert_ms", f"IF({triggers_alert}, {due_sql}, NULL)"
    )


def with_direction(readings: DataFrame) -> Sequences:
    """Order readings by event time and apply `add_direction`."""
    return add_direction(order_by_event_time(readings))


def with_turn(
    readings: DataFrame, fields: ColumnNames = SENSOR, is_stored: bool = False
) -> DataFrame:
    """Order readings by event time and apply `add_turning_point`."""
    return add_turning_point(
        order_by_event_time(readings, fields, is_stored), fields
    ).rows


def ends_rising_streak(interval_ms: int, fields: ColumnNames = SENSOR) -> Column:
    """Return whether a `with_turn` row is the last reading at or before a streak alert is due."""
    due_sql = f"try_add(turn.{fields.time}, {interval_ms})"
    is_last = f"{fields.time} <= {due_sql} AND (next_ms IS NULL OR next_ms > {due_sql})"
    return F.expr(f"turn.direction = {RISE} AND {is_last}")


def find_streak_alerts(
    rows: DataFrame, interval_ms: int, fields: ColumnNames = SENSOR
) -> DataFrame:
    """Return the streak alerts in `with_turn` output, treating the input as complete."""
    return rows.where(ends_rising_streak(interval_ms, fields)).selectExpr(
        fields.key,
        f"turn.{fields.time} AS rise_ms",
        f"turn.{fields.time} + {interval_ms} AS alert_ms",
        f"turn.{fields.value} AS rise_{fields.value}",
        f"{fields.value} AS alert_{fields.value}",
    )


def build_timers(directions: Sequences, interval_ms: int) -> DataFrame:
    """Build one timer per sensor and rise timestamp from `with_direction` output.

    Each has ``rise_ms``, a due time ``alert_ms`` and ``fall_ms``, the time of the fall that may
    cancel it (null if there is none). If several rises share a timestamp, the last one is used.
    """
    changes = directions.where("direction != 0")
    with_next_change = changes.running(
        next_move=next_row_value("struct(direction, ts_ms)")
    ).rows
    falls_within_interval = (
        f"next_move.direction = {FALL} AND next_move.ts_ms - {interval_ms} <= ts_ms"
    )
    fall_ms = F.expr(
        f"max_by(IF({falls_within_interval}, next_move.ts_ms, NULL), seq) AS fall_ms"
    )
    rises = with_next_change.where(f"direction = {RISE}")
    timers = rises.groupBy("sensor_id", F.col("ts_ms").alias("rise_ms")).agg(fall_ms)
    due_ms = F.expr(f"try_add(rise_ms, {interval_ms})")
    return timers.withColumn("alert_ms", due_ms).where("alert_ms IS NOT NULL")


def find_fired_timers(timers: DataFrame) -> DataFrame:
    """Return ``sensor_id`` and ``alert_ms`` for the timers from `build_timers` that fire.

    Any firing clears the sensor's reference to its latest timer, so a fall cannot cancel that
    timer if another fired in ``[rise_ms, fall_ms)``. These intervals do not overlap, so each timer
    prevents at most one cancellation. The rule therefore reduces to graph reachability from the
    timers with no ``fall_ms``.
    """
    timers = materialize(timers, "timers")
    events = timers.selectExpr(
        "sensor_id",
        "struct(alert_ms, fall_ms) AS timer",
        "posexplode(array(rise_ms, alert_ms)) AS (is_due, at_ms)",
    ).where("is_due = 1 OR timer.fall_ms IS NOT NULL")
    ordered = Sequences.of(events, ["sensor_id"], ["at_ms", "is_due"])
    with_cancellable_timer = ordered.running(
        contested=last_non_null("IF(is_due = 0, timer, NULL)")
    ).rows
    edges = with_cancellable_timer.where(
        "is_due = 1 AND at_ms < contested.fall_ms"
    ).selectExpr(
        "struct(timer.alert_ms, sensor_id) AS source",
        "struct(contested.alert_ms, sensor_id) AS target",
        "timer.fall_ms IS NULL AS is_live",
    )
    reachable_timers = (
        find_reachable_nodes(edges).select("node.sensor_id", "node.alert_ms").distinct()
    )
    return (
        timers.where("fall_ms IS NULL")
        .select("sensor_id", "alert_ms")
        .unionByName(reachable_timers)
    )


def find_timer_alerts(readings: DataFrame, interval_ms: int) -> DataFrame:
    """Return the timer rule's alerts for a complete history of readings."""
    return find_fired_timers(build_timers(with_direction(readings), interval_ms))


def _coalesce_with_existing(ordered: Sequences, name: str, computed_sql: str) -> str:
    return (
        f"coalesce({name}, {computed_sql})"
        if name in ordered.blocked.columns
        else computed_sql
    )
