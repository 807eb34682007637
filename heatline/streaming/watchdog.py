"""Processing-time inactivity alerts, built on Spark's keyed state and timers.

Alerts based on topic timestamps are deterministic, but stall when the whole topic goes idle.
Processing-time alerts still fire in that case. `InactivityTimer` also serves as a reference
implementation for other per-sensor processors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from heatline.session import register_module_by_value
from heatline.sources.topic import MESSAGE_ORDER_COLUMNS

register_module_by_value(__name__)

_MESSAGE_SCHEMA = "appended_us bigint, msg_partition bigint, msg_offset bigint, ts_ms bigint, temperature double"
_ALERT_SCHEMA = "sensor_id string, alert_ms bigint, ts_ms bigint, temperature double"


class InactivityTimer(StatefulProcessor):
    """Tracks a sensor's latest message and a single timer, which each newer message resets."""

    def __init__(self, interval_ms: int):
        self.interval_ms = interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last_message", _MESSAGE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        latest_message = max(row[1:] for row in rows)
        stored_message = self.last.get()
        if stored_message is None or latest_message > tuple(stored_message):
            self.last.update(latest_message)
            for expiry_ms in list(self.handle.listTimers()):
                self.handle.deleteTimer(expiry_ms)
            self.handle.registerTimer(
                timerValues.getCurrentProcessingTimeInMs() + self.interval_ms
            )
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        *_sort_key, ts_ms, temperature = self.last.get()
        alert_ms = expiredTimerInfo.getExpiryTimeInMs()
        yield Row(
            sensor_id=key[0], alert_ms=alert_ms, ts_ms=ts_ms, temperature=temperature
        )


def detect_processing_time_inactivity(
    messages: DataFrame, interval_ms: int
) -> DataFrame:
    """Emit ``sensor_id``, ``alert_ms`` and the latest message's fields once per inactivity period.

    Each task emits only its latest message per sensor, which avoids shuffling a hot sensor's rows.
    """
    order_columns = ["appended_us", *MESSAGE_ORDER_COLUMNS[1:]]

    def keep_latest_per_sensor(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        latest = []
        for batch in batches:
            sorted_messages = pd.concat([*latest, batch]).sort_values(order_columns)
            latest = [sorted_messages.drop_duplicates("sensor_id", keep="last")]
        yield from latest

    projected = messages.selectExpr(
        "sensor_id",
        "unix_micros(appended_at) AS appended_us",
        *order_columns[1:],
        "ts_ms",
        "temperature",
    )
    by_sensor = projected.mapInPandas(keep_latest_per_sensor, projected.schema).groupBy(
        "sensor_id"
    )
    return by_sensor.transformWithState(
        InactivityTimer(interval_ms),
        _ALERT_SCHEMA,
        outputMode="append",
        timeMode="ProcessingTime",
    )
