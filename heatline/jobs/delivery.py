"""Jobs that write readings to message logs, document indexes, keyed stores and custom receivers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators.keyed import get_latest_per_key, upsert
from heatline.operators.routing import union_all
from heatline.session import run_concurrently
from heatline.sinks.database import DatabaseTable
from heatline.sinks.locations import StoragePath
from heatline.sinks.receivers import ParquetReceiver, Receiver, deliver
from heatline.sinks.stores import DocumentIndex, LastValueStore, MessageLog
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.sources.lines import SENSOR_LINE, get_invalid_lines, parse_valid_lines
from heatline.sources.tables import (
    FILE_LINES_SCHEMA,
    READING_SCHEMA,
    SENSOR_STATE_SCHEMA,
    read_parquet,
    read_parquet_stream,
    read_readings_stream,
)
from heatline.streaming.consumer import TopicConsumer
from heatline.streaming.intake import with_seq_ordering, with_line_parsing
from heatline.streaming.runner import run_streams


def relay_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Format each valid message as a text record and append it to the outgoing log.

    Records are also written to ``target`` if set, such as ``kafka://host:9092/topic``.
    """
    consumer = TopicConsumer(spark, source, output, checkpoint)
    log = MessageLog(spark, output, target)
    run_streams(spark, checkpoint, every, log=consumer.writer(log.add))
    return log.read()


def keep_last_values(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each sensor's most recently received temperature in a key-value store.

    Changes are also written to ``target`` if set, a data source given as ``name?option=value&...``.
    """
    consumer = TopicConsumer(spark, source, output, checkpoint)
    store = LastValueStore(spark, output, target)
    run_streams(
        spark, checkpoint, every, store=consumer.writer(store.merge, keep_copies=True)
    )
    return store.read()


def index_sensor_lines(
    spark: SparkSession, source: str, output: str, target: str | None = None
) -> DataFrame:
    """Append one JSON document per valid sensor line to the index. Reruns append duplicates.

    Documents are also written to ``target`` if set, a data source given as
    ``name?option=value&...``.
    """
    lines_df = read_parquet(spark, source, FILE_LINES_SCHEMA)
    invalid_df = get_invalid_lines(lines_df, SENSOR_LINE)
    index = DocumentIndex(spark, output, target)
    quarantine = BatchLog(spark, f"{output}/quarantine", invalid_df.schema)
    # A batch is complete only once both tables have it, so a retry finishes it without duplicates.
    batch_id = min(index.documents.next_number(), quarantine.next_number())
    run_concurrently(
        spark,
        lambda: index.add(
            parse_valid_lines(lines_df, SENSOR_LINE), batch_id, time="ts"
        ),
        lambda: quarantine.append(invalid_df, batch_id),
    )
    return index.read()


def upsert_sensor_table(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    initial: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of sensor lines into a keyed table seeded from ``initial``."""
    table = SnapshotTable(
        spark,
        f"{output}/sensor",
        f"{SENSOR_STATE_SCHEMA}, change_kind string, seq bigint",
    )
    if initial and not table.numbers():
        seed_columns = {
            "change_kind": F.lit("untouched"),
            "seq": F.lit(None).cast("bigint"),
        }
        table.write(
            read_parquet(spark, initial, SENSOR_STATE_SCHEMA).withColumns(seed_columns),
            version=0,
        )

    def upsert_batch(readings_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        table.write(upsert(table.read(before=version), readings_df), version)

    lines_df = read_parquet_stream(spark, source, FILE_LINES_SCHEMA, in_any_order=True)
    handler = with_line_parsing(upsert_batch, SENSOR_LINE, output)
    run_streams(
        spark, checkpoint, every, table=lines_df.writeStream.foreachBatch(handler)
    )
    return table.read()


def upsert_into_database(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    url: str,
    table: str = "sensor",
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of sensor lines into a database table at the JDBC ``url``.

    Each batch is one transaction with one row per sensor. Rejected lines are written to ``output``.
    """
    db_table = DatabaseTable(spark, url, table)

    def upsert_batch(readings_df: DataFrame, batch_id: int) -> None:
        db_table.upsert(get_latest_per_key(readings_df, ["sensor_id"], "seq"))

    lines_df = read_parquet_stream(spark, source, FILE_LINES_SCHEMA)
    handler = with_seq_ordering(
        with_line_parsing(upsert_batch, SENSOR_LINE, output), output, checkpoint
    )
    run_streams(
        spark, checkpoint, every, table=lines_df.writeStream.foreachBatch(handler)
    )
    return db_table.read()


def fan_out_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    *,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Fan out one topic to the outgoing log, the document index and the last-value store.

    All three sinks receive the same batches. If the job stops between writes, the batch is replayed
    and sinks that already have it are unchanged. ``on_written`` is called with the sink name after
    each write. Returns a per-sensor summary of the three sinks.
    """
    consumer = TopicConsumer(spark, source, output, checkpoint)
    log = MessageLog(spark, output)
    index = DocumentIndex(spark, output)
    store = LastValueStore(spark, output)
    sink_writers = {"log": log.add, "index": index.add, "store": store.merge}

    def write_to_sinks(readings_df: DataFrame, batch_id: int) -> None:
        for name, write in sink_writers.items():
            write(readings_df, batch_id)
            if on_written:
                on_written(name)

    run_streams(spark, checkpoint, every, outputs=consumer.writer(write_to_sinks))
    combined_df = union_all(
        log.read().selectExpr("sensor_id", "'log' AS output", "NULL AS temperature"),
        index.read().selectExpr(
            "id AS sensor_id", "'index' AS output", "NULL AS temperature"
        ),
        store.read().selectExpr("sensor_id", "'store' AS output", "temperature"),
    )
    return combined_df.groupBy("sensor_id").agg(
        F.expr("count_if(output = 'log') AS n_records"),
        F.expr("count_if(output = 'index') AS n_documents"),
        F.expr("max(temperature) AS last_temperature"),
    )


def deliver_to_receiver(
    spark: SparkSession,
    source: str,
    receiver: Receiver,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Deliver each valid reading in a stream to a custom receiver exactly once."""
    readings_df = read_readings_stream(spark, source, in_any_order=True)
    writer = readings_df.writeStream.foreachBatch(partial(deliver, receiver=receiver))
    run_streams(spark, checkpoint, every, receiver=writer)


def deliver_to_folder(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    *,
    receiver_type: type[ParquetReceiver] = ParquetReceiver,
) -> DataFrame:
    """Write a stream of readings to a directory using a Parquet receiver."""
    target_dir = StoragePath(spark, f"{output}/received")
    deliver_to_receiver(
        spark, source, receiver_type(target_dir.uri()), checkpoint, every
    )
    return BatchLog(spark, target_dir.path, READING_SCHEMA).read()
