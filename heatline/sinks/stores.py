"""Sinks for sensor readings: the message log, the document index and the last-value store.

Each is backed by a table that stores every batch exactly once. If a ``target`` is given, batches
are also forwarded to that external serving system; see `Connector.at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.formats import (
    build_document_fields,
    record_text,
    temperature_text,
)
from heatline.operators.keyed import get_latest_per_key
from heatline.sinks.connectors import Connector
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.sources.topic import MESSAGE_KEY_COLUMNS, MESSAGE_ORDER_COLUMNS

# Downstream consumers depend on these output names.
INDEX_NAME = "sensor"
STORE_NAME = "sensor_temperature"


class MessageLog:
    """An output log with each message's ``record_text``, source partition, offset and sensor ID."""

    def __init__(self, spark: SparkSession, output: str, target: str | None = None):
        schema = "msg_partition bigint, msg_offset bigint, sensor_id string, record_text string"
        self.records = BatchLog(spark, f"{output}/log", schema)
        self.target = Connector.at(target) if target else None

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Append a batch of decoded messages. Records are forwarded to the target as ``value``."""
        text = record_text(F.col("sensor_id"), F.col("ts_ms"), F.col("temperature"))
        self.records.append(messages.withColumn("record_text", text), batch_id)
        if self.target:
            committed_df = self.records.read_batches([batch_id])
            self.target.append(committed_df.selectExpr("record_text AS value"))

    def read(self) -> DataFrame:
        """Read all records."""
        return self.records.read()


class DocumentIndex:
    """An append-only directory of JSON Lines files for bulk loading into a search engine."""

    def __init__(self, spark: SparkSession, output: str, target: str | None = None):
        schema = "id string, ts string, temp string"
        self.documents = BatchLog(spark, f"{output}/{INDEX_NAME}", schema, "json")
        self.target = Connector.at(target) if target else None

    def add(self, readings: DataFrame, batch_id: int, time: str = "ts_ms") -> None:
        """Append one document per reading. Documents have no unique key, so duplicates are kept."""
        fields = build_document_fields(
            F.col("sensor_id"), F.col(time), F.col("temperature")
        )
        self.documents.append(readings.select(*fields), batch_id)
        if self.target:
            self.target.append(self.documents.read_batches([batch_id]))

    def read(self) -> DataFrame:
        """Read all documents."""
        return self.documents.read()


class LastValueStore:
    """A store of the latest temperature per sensor, as both a number and text.

    Each entry records the position of its source message, so older messages never overwrite it.
    """

    def __init__(self, spark: SparkSession, output: str, target: str | None = None):
        self.entries = SnapshotTable(
            spark,
            f"{output}/{STORE_NAME}",
            "sensor_id string, temperature_text string, temperature double, "
            "appended_at timestamp, msg_partition bigint, msg_offset bigint",
        )
        self.target = Connector.at(target) if target else None

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert a batch of decoded messages and forward new or updated entries to the target."""
        columns = ["sensor_id", "temperature", *MESSAGE_ORDER_COLUMNS]
        previous_df = self.entries.read(before=batch_id).select(*columns)
        latest_df = get_latest_per_key(
            messages.select(*columns).union(previous_df),
            ["sensor_id"],
            *MESSAGE_ORDER_COLUMNS,
        )
        text = temperature_text(F.col("temperature"))
        self.entries.write(latest_df.withColumn("temperature_text", text), batch_id)
        if self.target:
            changed_df = self.entries.read().join(
                previous_df, MESSAGE_KEY_COLUMNS, "left_anti"
            )
            self.target.append(changed_df.select("sensor_id", "temperature_text"))

    def read(self) -> DataFrame:
        """Read the current entries."""
        return self.entries.read()
