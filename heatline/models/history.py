"""Lag and trend features from each sensor's recent readings, computed without look-ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatline.defaults import ALERT_INTERVAL_MS
from heatline.operators.rolling import order_by_event_time

HISTORY_LENGTH = 8
# Maximum plausible temperature change between consecutive readings, and across a reporting gap.
SPIKE_DEGREES = 8
SPIKE_DEGREES_AFTER_PAUSE = 25


def with_lag_features(readings: DataFrame, include_current: bool) -> DataFrame:
    """Add features from the last `HISTORY_LENGTH` readings, optionally including the current one.

    Adds these columns, where ``i`` is the lag index and 0 is the most recent:

    * ``value_i`` and ``age_i``: the temperature and its age in milliseconds;
    * ``level``: ``value_0``, or the rolling median if that value is a spike;
    * ``offset_i``: ``value_i`` minus the level; null for spikes and for readings before a gap;
    * ``steadiness``: from 0 when the changes cancel out to 1 when they all have the same sign;
    * ``pace``: rate of change in degrees per millisecond.
    """
    lags = range(HISTORY_LENGTH)
    first_lag = 0 if include_current else 1
    lag_exprs = {}
    for i in lags:
        lag_exprs[f"value_{i}"] = f"lag(temperature, {i + first_lag}) OVER ({{window}})"
        lag_exprs[f"age_{i}"] = (
            f"try_subtract(ts_ms, lag(ts_ms, {i + first_lag}) OVER ({{window}}))"
        )
    projected = readings.select("seq", "sensor_id", "ts_ms", "temperature")
    features = (
        order_by_event_time(projected).looking_back(HISTORY_LENGTH, **lag_exprs).rows
    )

    is_recent = [f"age_{i} - age_0 <= {ALERT_INTERVAL_MS}" for i in lags]
    median = f"IF({is_recent[4]}, {_rolling_median_sql(5)}, {_rolling_median_sql(3)}) AS usual"
    spike_threshold = (
        f"IF({is_recent[1]}, {SPIKE_DEGREES}, {SPIKE_DEGREES_AFTER_PAUSE})"
    )
    level = f"IF(abs(value_0 - usual) > {spike_threshold}, usual, value_0) AS level"
    offsets = [
        f"IF({is_recent[i]} AND abs(value_{i} - level) <= {SPIKE_DEGREES}, value_{i} - level, NULL) "
        f"AS offset_{i}"
        for i in lags
    ]

    deltas = [f"coalesce(offset_{i - 1} - offset_{i}, 0)" for i in lags[1:]]
    net_change = " + ".join(deltas)
    total_variation = " + ".join(f"abs({delta})" for delta in deltas)
    valid_ages = ", ".join(f"IF(offset_{i} IS NULL, NULL, age_{i})" for i in lags)
    trend = [
        f"coalesce(try_divide(abs({net_change}), {total_variation}), 0) AS steadiness",
        f"coalesce(try_divide({net_change}, greatest({valid_ages}) - age_0), 0) AS pace",
    ]
    for exprs in ([median], [level], offsets, trend):
        features = features.selectExpr("*", *exprs)
    return features.drop("usual")


def _rolling_median_sql(window_size: int) -> str:
    values = ", ".join(f"value_{i}" for i in range(window_size))
    return f"sort_array(array({values}))[{window_size // 2}]"
