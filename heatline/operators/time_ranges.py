"""Time-range predicates for reading only the stored history that a new batch can affect.

Parquet skips the rest using min/max statistics, provided that each file is sorted by time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import utc_day


@dataclass(frozen=True)
class TimeRanges:
    """A small set of closed ranges in epoch milliseconds.

    A single range would span all history if just one clock reset to 1970. Timestamps are instead
    bucketed by log2 of their age in days, which gives fewer than a hundred ranges.
    """

    bounds: list[tuple[int, int]]

    @classmethod
    def covering(
        cls, rows: DataFrame, time_col: str, today: int | None = None
    ) -> TimeRanges:
        """Build ranges covering every ``time_col`` value, narrowest around epoch day ``today``."""
        reference_day = F.unix_date(F.current_date()) if today is None else F.lit(today)
        age_days = reference_day - utc_day(F.col(time_col))
        age_bucket = F.signum(age_days) * F.ceil(F.log2(1 + F.abs(age_days)))
        ranges = (
            rows.groupBy(age_bucket).agg(F.min(time_col), F.max(time_col)).collect()
        )
        return cls([(lower, upper) for _, lower, upper in ranges])

    def extended(self, by_ms: int) -> TimeRanges:
        """Return the ranges with each upper bound moved ``by_ms`` later."""
        return TimeRanges([(lower, upper + by_ms) for lower, upper in self.bounds])

    def preceded(self, by_ms: int) -> TimeRanges:
        """Return the ranges with each lower bound moved ``by_ms`` earlier."""
        return TimeRanges([(lower - by_ms, upper) for lower, upper in self.bounds])

    def overlap(self, start_col: str, end_col: str) -> str:
        """Return a Parquet pushdown predicate: ``[start_col, end_col]`` overlaps any range."""
        predicates = [
            f"({end_col} >= {lower} AND {start_col} <= {upper})"
            for lower, upper in self.bounds
        ]
        return " OR ".join(predicates or ["false"])

    def hold(self, time_col: str) -> str:
        """Return a Parquet pushdown predicate: ``time_col`` falls within any range."""
        return self.overlap(time_col, time_col)
