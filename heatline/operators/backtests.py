"""Backtest the rising-temperature alert against observed overheats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.rising import ends_rising_streak, with_turn
from heatline.operators.sequences import Sequences, last_non_null, next_non_null
from heatline.scratch import materialize


def backtest_rising_rule(
    readings: DataFrame, intervals_ms: Sequence[int], threshold: float, horizon_ms: int
) -> DataFrame:
    """Return total and matched alert and overheat counts, and mean lead time, per interval.

    An overheat is an upward crossing of ``threshold``. It matches the same sensor's alerts from at
    most ``horizon_ms`` earlier. Each event is compared only with its nearest candidate match, which
    avoids a pairwise join. All intervals are evaluated in one pass over the readings.
    """
    is_overheat = (F.col("temperature") > threshold) & (
        F.coalesce("previous_value", F.lit(0.0)) <= threshold
    )
    # Array position is 2 * interval index for an alert, plus 1 for an overheat.
    event_times = []
    for interval_ms in intervals_ms:
        event_times.append(
            F.when(ends_rising_streak(interval_ms), F.col("turn.ts_ms") + interval_ms)
        )
        event_times.append(F.when(is_overheat, F.col("ts_ms")))
    exploded = with_turn(readings).select(
        "sensor_id", F.posexplode(F.array(*event_times))
    )
    events = exploded.where("col IS NOT NULL").selectExpr(
        "sensor_id", "pos DIV 2 AS rule", "col AS at_ms", "pos % 2 AS is_overheat"
    )
    events = materialize(
        events.groupBy(*events.columns).agg(F.expr("count(*) AS n")), "events"
    )
    with_nearest = Sequences.of(
        events, ["sensor_id", "rule"], ["at_ms", "is_overheat"]
    ).running(
        alert_ms=last_non_null("IF(is_overheat = 0, at_ms, NULL)"),
        overheat_ms=next_non_null("IF(is_overheat = 1, at_ms, NULL)"),
    )
    lead_time = "try_subtract(IF(is_overheat = 1, at_ms, overheat_ms), alert_ms)"
    matched = with_nearest.with_column(
        "lead_ms", f"IF({lead_time} <= {horizon_ms}, {lead_time}, NULL)"
    ).rows

    def build_report(rule_index: int, interval_ms: int):
        alert_filter, overheat_filter = (
            f"rule = {rule_index} AND is_overheat = {flag}" for flag in (0, 1)
        )
        count_filters = {
            "n_alerts": alert_filter,
            "n_confirmed": f"{alert_filter} AND lead_ms IS NOT NULL",
            "n_overheats": overheat_filter,
            "n_warned": f"{overheat_filter} AND lead_ms IS NOT NULL",
        }
        sums = {
            name: f"coalesce(sum(IF({condition}, n, 0)), 0)"
            for name, condition in count_filters.items()
        }
        total_lead_time = f"sum(IF({overheat_filter}, double(n) * lead_ms, NULL))"
        return F.struct(
            F.expr(f"{interval_ms}L AS interval_ms"),
            *[F.expr(f"{total} AS {name}") for name, total in sums.items()],
            F.expr(
                f"try_divide({total_lead_time}, {sums['n_warned']}) AS mean_lead_ms"
            ),
        )

    reports = F.array(*[build_report(*rule) for rule in enumerate(intervals_ms)])
    return matched.agg(reports.alias("reports")).select(F.inline("reports"))
