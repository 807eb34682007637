"""Per-sensor running aggregates, updated after every reading in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.defaults import HIGH_TEMPERATURE
from heatline.operators.fields import SENSOR, ColumnNames
from heatline.operators.routing import temperature_tag, with_tag
from heatline.operators.sequences import Sequences, last_non_null, lowest, total
from heatline.scratch import materialize


def order_by_arrival(
    readings: DataFrame, fields: ColumnNames = SENSOR, is_stored: bool = False
) -> Sequences:
    """Order each sensor's readings by arrival. For ``is_stored``, see `Sequences.of`."""
    return Sequences.of(readings, [fields.key], [fields.order], is_stored)


def order_by_event_time(
    readings: DataFrame, fields: ColumnNames = SENSOR, is_stored: bool = False
) -> Sequences:
    """Order each sensor's readings by event time, breaking ties by arrival order."""
    return Sequences.of(readings, [fields.key], [fields.time, fields.order], is_stored)


def assign_row_numbers(
    rows: DataFrame, key: str, order: list[str], output_col: str
) -> DataFrame:
    """Return ``key``, ``order`` and a per-key row number ``output_col``, allowing duplicates."""
    row_counts = materialize(
        rows.groupBy(key, *order).agg(F.expr("count(*) AS _n")), "distinct-rows"
    )
    cumulative_counts = (
        Sequences.of(row_counts, [key], order, is_stored=True)
        .running(_last=total("_n"))
        .rows
    )
    return cumulative_counts.selectExpr(
        key, *order, f"explode(sequence(_last - _n + 1, _last)) AS {output_col}"
    )


def add_running_min(
    ordered: Sequences, fields: ColumnNames, payload_col: str
) -> Sequences:
    """Add ``lowest``, a struct of the value, order and ``payload_col`` of the minimum row so far.

    The earlier row wins a tie. ``lowest_before`` is the same but excludes the current row.
    """
    record_sql = f"struct({fields.value}, {fields.order}, {payload_col})"
    with_previous_min = ordered.running(
        lowest_before=lowest(record_sql, inclusive=False)
    )
    return with_previous_min.with_column(
        "lowest", f"least({record_sql}, lowest_before)"
    )


def with_rolling_minimum(
    readings: DataFrame, fields: ColumnNames = SENSOR, reduced: str = "reduced_ms"
) -> DataFrame:
    """Add each sensor's running minimum record and its rolling reduction.

    ``min_<value>``, ``min_<order>`` and ``min_<time>`` describe the minimum record; the earlier
    one wins a tie. The reduction pairs that temperature with the ``reduced`` column: the reading's
    timestamp, plus one for every reading after the sensor's first (null on overflow).
    """
    time_col = fields.time
    return add_running_min(
        order_by_arrival(readings, fields), fields, time_col
    ).rows.selectExpr(
        *readings.columns,
        *[
            f"lowest.{name} AS min_{name}"
            for name in (fields.value, fields.order, time_col)
        ],
        f"IF(lowest_before IS NULL, {time_col}, try_add({time_col}, 1)) AS {reduced}",
    )


def threshold_crossings(
    readings: DataFrame, threshold: float = HIGH_TEMPERATURE
) -> DataFrame:
    """Return readings whose ``tag`` differs from that of the sensor's ``previous_temperature``."""
    previous = last_non_null("temperature", inclusive=False)
    rows = order_by_arrival(readings).running(previous_temperature=previous).rows
    tagged = with_tag(rows.where("previous_temperature IS NOT NULL"), threshold)
    return tagged.where(
        F.col("tag") != temperature_tag(F.col("previous_temperature"), threshold)
    )
