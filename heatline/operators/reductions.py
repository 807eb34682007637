"""Order-preserving aggregation with user-defined reductions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows collected into one array in the first aggregation stage.
FAN_IN = 1 << 15


@dataclass(frozen=True)
class Reduction:
    """``start`` maps a value to a state struct; ``join`` merges an earlier and a later state.

    Both build column expressions, so the fold stays in the JVM. ``join`` must be associative, but
    need not be commutative.
    """

    start: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def _build_segment(first: Column, last: Column, max_jump: Column) -> Column:
    return F.struct(
        first.alias("first_temperature"),
        last.alias("last_temperature"),
        max_jump.alias("largest_jump"),
    )


def _merge_segments(earlier: Column, later: Column) -> Column:
    boundary_jump = F.abs(later.first_temperature - earlier.last_temperature)
    max_jump = F.greatest(earlier.largest_jump, boundary_jump, later.largest_jump)
    return _build_segment(earlier.first_temperature, later.last_temperature, max_jump)


# Tracks the first and last temperature and the largest absolute change between consecutive ones.
MAX_JUMP = Reduction(
    lambda value: _build_segment(value, value, F.lit(0.0)), _merge_segments
)


def fold_in_order(
    records: DataFrame,
    keys: list[str],
    reduction: Reduction,
    fan_in: int = FAN_IN,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Reduce ``record`` per key in ``place`` order, with the total ``n`` and maximum ``place``.

    ``place`` is a unique row number. Adjacent records are reduced first and the partial results
    then merged, so a group of a billion rows is spread over many tasks and needs no large array.

    ``earlier`` holds at most one previous result per key, which is assigned ``place`` 0. It is
    already reduced, so it skips the first stage.
    """
    record_type = records.schema["record"].dataType.simpleString()

    def reduce_groups(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        collected = df.groupBy(*group_cols).agg(
            F.sort_array(F.collect_list(F.struct("place", "record"))).record.alias(
                "records"
            ),
            F.sum("n").alias("n"),
            F.max("place").alias("place"),
        )
        initial_state = F.col("records")[0].cast(record_type)
        record = F.aggregate(
            F.slice("records", 2, F.size("records")), initial_state, reduction.join
        )
        return collected.select(*keys, "n", "place", record.alias("record"))

    partials = reduce_groups(records, *keys, F.expr(f"place DIV {fan_in}"))
    if earlier is not None:
        partials = partials.unionByName(earlier.selectExpr("*", "0L AS place"))
    return reduce_groups(partials, *keys)
