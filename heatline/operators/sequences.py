"""Skew-tolerant running aggregates over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and one busy sensor may account for
a third of a feed. `Sequences` splits such a hot key into ordered blocks and runs the window per
block. Values needed from other blocks are aggregated separately, to one small row per block, and
joined back. Without hot keys, this reduces to a plain window::

    by_sensor = Sequences.of(readings, keys=["sensor_id"], order=["seq"])
    by_sensor.running(n=running_count(), coldest=lowest("temperature")).rows

Values and conditions are SQL expressions. The input is read twice, once for a sample and once in
full. If there are hot keys, the second read materializes it with their rows in separate files. Each
step reads only those files to compute and materialize its block summaries, so the final plan has
one scan and one shuffle however many steps are chained, plus one small join per step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.blocks import BlockBoundaries
from heatline.scratch import materialize

BLOCK_COLUMN = "_block"

_PRECEDING_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a block and combined across blocks."""

    value: str
    # SQL template over a {window}, excluding the current row. Also applied to block summaries.
    scan: str
    # SQL template that aggregates {value} over a whole block, ordered by {position}.
    summary: str
    # Combines partial results, given nearest first.
    combine: Callable[[list[str]], str]
    inclusive: bool


def total(value: str, *, inclusive: bool = True) -> RunningAggregate:
    """Return the running sum of ``value``, including the current row if ``inclusive``."""
    return RunningAggregate(
        value,
        "sum({value}) " + _PRECEDING_ROWS_FRAME,
        "sum({value})",
        _null_safe_sum_sql,
        inclusive,
    )


def lowest(value: str, *, inclusive: bool = True) -> RunningAggregate:
    """Return the running minimum of ``value``, including the current row if ``inclusive``."""
    return RunningAggregate(
        value,
        "min({value}) " + _PRECEDING_ROWS_FRAME,
        "min({value})",
        _make_sql_combiner("least"),
        inclusive,
    )


def highest(value: str, *, inclusive: bool = True) -> RunningAggregate:
    """Return the running maximum of ``value``, including the current row if ``inclusive``."""
    return RunningAggregate(
        value,
        "max({value}) " + _PRECEDING_ROWS_FRAME,
        "max({value})",
        _make_sql_combiner("greatest"),
        inclusive,
    )


def last_non_null(value: str, *, inclusive: bool = True) -> RunningAggregate:
    """Return the last non-null ``value`` so far, including the current row if ``inclusive``."""
    summary = "max_by({value}, IF({value} IS NULL, NULL, {position}))"
    return RunningAggregate(
        value,
        "last({value}, true) " + _PRECEDING_ROWS_FRAME,
        summary,
        _make_sql_combiner("coalesce"),
        inclusive,
    )


def next_row_value(value: str) -> RunningAggregate:
    """Return the next row's ``value``, or null on a key's last row. ``value`` must not be null."""
    scan = "lead({value}) OVER ({window})"
    summary = "min_by({value}, {position})"
    return RunningAggregate(
        value, scan, summary, _make_sql_combiner("coalesce"), inclusive=False
    )


def next_non_null(value: str) -> RunningAggregate:
    """Return the first non-null ``value`` after the current row."""
    scan = "lead({value}) IGNORE NULLS OVER ({window})"
    summary = "min_by({value}, IF({value} IS NULL, NULL, {position}))"
    return RunningAggregate(
        value, scan, summary, _make_sql_combiner("coalesce"), inclusive=False
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return total("1")


@dataclass(frozen=True)
class Sequences:
    """Rows ordered per key and split into blocks.

    The ``keys`` and the numeric ``order`` columns must be non-null and together uniquely identify
    a row. Without keys, all rows form one sequence.
    """

    blocked: DataFrame
    keys: list[str]
    order: list[str]
    # Whether any block may depend on another.
    has_hot_keys: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: list[str], order: list[str], is_stored: bool = False
    ) -> Sequences:
        """Detect hot keys and split them into blocks.

        Set ``is_stored`` to avoid copying rows that are already cached or materialized.
        """
        boundaries = BlockBoundaries.of(rows, keys, order)
        blocked = boundaries.number_blocks(rows, BLOCK_COLUMN)
        if boundaries.positions and not is_stored:
            flagged = blocked.selectExpr("*", f"{BLOCK_COLUMN} >= 0 AS of_hot_key")
            blocked = materialize(flagged, "blocks", ["of_hot_key"]).drop("of_hot_key")
        return cls(blocked, keys, order, bool(boundaries.positions))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.blocked.drop(BLOCK_COLUMN)

    @property
    def block_columns(self) -> list[str]:
        """The columns of ``blocked`` that identify a block."""
        return [BLOCK_COLUMN, *self.keys]

    @property
    def hot_rows(self) -> DataFrame:
        """The hot-key rows of ``blocked``, which other blocks may depend on."""
        return self.blocked.where(f"{BLOCK_COLUMN} >= 0")

    def where(self, condition: str) -> Sequences:
        """Filter rows by ``condition``. Later steps see only the matching rows."""
        return replace(self, blocked=self.blocked.where(condition))

    def with_column(self, name: str, value: str) -> Sequences:
        """Add or replace a column that depends only on the current row."""
        return replace(self, blocked=self.blocked.withColumn(name, F.expr(value)))

    def running(self, **aggregates: RunningAggregate) -> Sequences:
        """Add or replace one column per aggregate. Chained steps share one shuffle of the rows."""
        window = _window_spec_sql(self.block_columns, self.order)
        window_exprs = {
            f"_near_{name}": agg.scan.format(value=agg.value, window=window)
            for name, agg in aggregates.items()
        }
        rows = self.blocked.selectExpr("*", *_alias_expressions(window_exprs))
        prefixes = ["_near"]
        if self.has_hot_keys:
            rows = rows.join(self._carried(aggregates), self.block_columns, "left")
            prefixes.append("_far")
        partial_cols = {
            name: [f"{prefix}_{name}" for prefix in prefixes] for name in aggregates
        }
        combined = {
            name: F.expr(agg.combine([agg.value] * agg.inclusive + partial_cols[name]))
            for name, agg in aggregates.items()
        }
        temp_cols = [column for columns in partial_cols.values() for column in columns]
        return replace(self, blocked=rows.withColumns(combined).drop(*temp_cols))

    def looking_back(self, n_preceding: int, **columns: str) -> Sequences:
        """Add ``OVER ({window} ...)`` columns that read at most ``n_preceding`` earlier rows.

        Each block is padded with copies of the rows just before it, which are dropped afterwards.
        """
        window = _window_spec_sql(self.block_columns, self.order)
        rows = self.blocked.selectExpr("*", "false AS _lent")
        if self.has_hot_keys:
            overlap_rows = self._rows_before_blocks(n_preceding).selectExpr(
                "*", "true AS _lent"
            )
            rows = rows.unionByName(overlap_rows)
        window_exprs = _alias_expressions(
            {name: value.format(window=window) for name, value in columns.items()}
        )
        return replace(
            self,
            blocked=rows.selectExpr("*", *window_exprs)
            .where("NOT _lent")
            .drop("_lent"),
        )

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each block of a hot key, compute the aggregates over the key's other blocks."""
        position = f"({', '.join(self.order)})"
        summary_exprs = {
            name: agg.summary.format(value=f"({agg.value})", position=position)
            for name, agg in aggregates.items()
        }
        summaries = self.hot_rows.groupBy(*self.block_columns).agg(
            *map(F.expr, _alias_expressions(summary_exprs))
        )
        window = _window_spec_sql(self.keys, [BLOCK_COLUMN])
        window_exprs = {
            f"_far_{name}": agg.scan.format(value=name, window=window)
            for name, agg in aggregates.items()
        }
        return materialize(
            summaries.selectExpr(
                *self.block_columns, *_alias_expressions(window_exprs)
            ),
            "carried",
        )

    def _rows_before_blocks(self, n_preceding: int) -> DataFrame:
        """Return up to ``n_preceding`` rows before each hot-key block, labelled with that block."""
        descending_window = _window_spec_sql(
            self.block_columns, [f"{name} DESC" for name in self.order]
        )
        ranked = self.hot_rows.selectExpr(
            "*", f"row_number() OVER ({descending_window}) AS _from_end"
        )
        payload = ", ".join(
            name for name in self.blocked.columns if name not in self.block_columns
        )
        key_window = _window_spec_sql(self.keys, self.order)
        lookback_window = (
            f"{key_window} ROWS BETWEEN {n_preceding} PRECEDING AND 1 PRECEDING"
        )
        block_tails = ranked.where(f"_from_end <= {n_preceding}").selectExpr(
            *self.block_columns,
            f"lag({BLOCK_COLUMN}) OVER ({key_window}) != {BLOCK_COLUMN} AS _opens_block",
            f"collect_list(struct({payload})) OVER ({lookback_window}) AS _before",
        )
        overlap_rows = block_tails.where("_opens_block").selectExpr(
            *self.block_columns, "inline(_before)"
        )
        return materialize(overlap_rows, "lent-rows")


def _window_spec_sql(keys: list[str], order: list[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in expressions.items()]


def _make_sql_combiner(function_name: str) -> Callable[[list[str]], str]:
    return lambda parts: (
        f"{function_name}({', '.join(parts)})" if len(parts) > 1 else parts[0]
    )


def _null_safe_sum_sql(parts: list[str]) -> str:
    return " + ".join(f"coalesce({part}, 0)" for part in parts)
