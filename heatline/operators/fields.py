"""Configurable column names that let the ordered operators run on any keyed table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnNames:
    """Column names, which must not require quoting. Defaults match the sensor readings schema."""

    key: str = "sensor_id"
    # Integer sequence number in arrival order, unique within a key.
    order: str = "seq"
    # Event time in epoch milliseconds.
    time: str = "ts_ms"
    value: str = "temperature"


SENSOR = ColumnNames()
