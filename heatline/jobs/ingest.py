"""Jobs that ingest raw feeds into typed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from heatline.operators.feeds import (
    file_verdicts,
    union_reading_sources,
    compute_next_offsets,
    get_pending_messages,
)
from heatline.operators.keyed import join_aggregate
from heatline.scratch import materialize, short_lived_scratch
from heatline.session import run_concurrently
from heatline.sinks.locations import StoragePath
from heatline.sinks.tables import BatchLog, SnapshotTable, publish_table
from heatline.sources.archive import ArchiveDataSource
from heatline.sources.lines import SENSOR_LINE, get_invalid_lines, parse_valid_lines
from heatline.sources.tables import (
    DEVICE_FEED_SCHEMA,
    FILE_LINES_SCHEMA,
    MESSAGES_SCHEMA,
    OFFSETS_SCHEMA,
    read_parquet,
    filter_valid_readings,
)
from heatline.sources.text_files import (
    FILE_KEY_COLUMNS,
    assign_line_numbers,
    read_text_files,
    read_text_stream,
)
from heatline.sources.topic import decode_valid_messages
from heatline.streaming.consumer import TopicConsumer
from heatline.streaming.outputs import AppendOutput, quarantine_invalid_lines
from heatline.streaming.runner import run_rate_limited_stream, run_streams

# Transforms a raw line so that it is more likely to parse.
Repair = Callable[[Column], Column]

_LINEAGE_SCHEMA = "seq bigint, arrived_at timestamp, file_name string, line_no bigint"
_NUMBERED_LINES_SCHEMA = f"{_LINEAGE_SCHEMA}, line string"
_FILE_ID = f"struct({', '.join(FILE_KEY_COLUMNS)})"
# ``seq`` is not unique across imports, so lines are keyed by file and position within the file.
_LINE_ID = "struct(arrived_at, file_name, coalesce(line_no, seq) AS place)"


def import_text_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Import plain text files as a feed of numbered lines for the batch jobs.

    Subsequent runs append only new files and continue the numbering.
    """
    feed = BatchLog(spark, output, _NUMBERED_LINES_SCHEMA)
    new_lines_df = _anti_join(read_text_files(spark, source), feed.read(), _FILE_ID)
    with short_lived_scratch():
        lines_df, n_splits = assign_line_numbers(
            new_lines_df, feed.marks().get("n_splits", 0)
        )
        feed.append(lines_df, feed.next_number(), {"n_splits": n_splits})
    return feed.read()


def capture_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Write numbered lines from incoming text files to ``output`` for streaming jobs to consume."""
    feed = BatchLog(spark, output, _NUMBERED_LINES_SCHEMA)
    feed.root.make_folder()

    @short_lived_scratch()
    def append_batch(df: DataFrame, batch_id: int) -> None:
        lines_df, n_splits = assign_line_numbers(
            df, feed.marks(before=batch_id).get("n_splits", 0)
        )
        feed.append(lines_df, batch_id, {"n_splits": n_splits})

    writer = read_text_stream(spark, source).writeStream.foreachBatch(append_batch)
    run_streams(spark, checkpoint, every, lines=writer)
    return feed.read()


def ingest_sensor_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load valid sensor lines into a typed table and quarantine invalid ones with a reason.

    The job is idempotent: lines already in either table are skipped.
    """
    lines_df = read_parquet(spark, source, _NUMBERED_LINES_SCHEMA)
    readings, quarantine = _open_ingest_tables(
        spark, f"{output}/readings", f"{output}/quarantine"
    )
    invalid_df, version = (
        get_invalid_lines(lines_df, SENSOR_LINE),
        quarantine.next_number(),
    )
    if version:
        existing_df = _union_with_quarantine(
            readings.read().where("raw_line IS NOT NULL"), quarantine.read()
        )
        invalid_df = quarantine.read().unionByName(
            _anti_join(invalid_df, existing_df, _LINE_ID)
        )
    valid_df = parse_valid_lines(lines_df, SENSOR_LINE).selectExpr(
        "*", "string(NULL) AS raw_line"
    )
    run_concurrently(
        spark,
        lambda: _append_missing(readings, valid_df, _LINE_ID),
        lambda: quarantine.write(invalid_df, version),
    )
    return _union_with_quarantine(readings.read(), quarantine.read())


def replay_quarantine(
    spark: SparkSession, table: str, quarantine: str, repairs: Sequence[Repair]
) -> DataFrame:
    """Apply ``repairs`` in order to quarantined lines and move those that parse to the typed table.

    ``table`` and ``quarantine`` are the output paths of `ingest_sensor_lines`. Repaired lines keep
    their original text in ``raw_line``. They are appended before being removed from quarantine, so
    a rerun completes an interrupted move.
    """
    readings, quarantine_table = _open_ingest_tables(spark, table, quarantine)
    repaired_line = reduce(lambda text, repair: repair(text), repairs, F.col("line"))
    candidates_df = (
        quarantine_table.read()
        .drop("outcome")
        .withColumns({"raw_line": F.col("line"), "line": repaired_line})
    )
    repaired_df = parse_valid_lines(candidates_df, SENSOR_LINE)
    already_replayed_df = readings.read().where("raw_line IS NOT NULL")
    readings.append(
        _anti_join(repaired_df, already_replayed_df, _LINE_ID), readings.next_number()
    )
    quarantine_table.write(
        _anti_join(quarantine_table.read(), repaired_df, _LINE_ID),
        quarantine_table.next_number(),
    )
    return _union_with_quarantine(readings.read(), quarantine_table.read())


def load_clean_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load sensor files with no invalid lines and record where each rejected file first fails.

    Empty lines are ignored. Files already in the table are skipped.
    """
    lines_df = read_parquet(spark, source, FILE_LINES_SCHEMA)
    validation_df = materialize(file_verdicts(lines_df), "file-verdicts")
    failed_df = validation_df.where("n_bad > 0")
    valid_df = parse_valid_lines(
        lines_df.join(failed_df, "file_name", "left_anti"), SENSOR_LINE
    )

    readings = BatchLog(spark, f"{output}/readings", valid_df.schema)
    failures = SnapshotTable(spark, f"{output}/failed_files", failed_df.schema)
    run_concurrently(
        spark,
        lambda: _append_missing(readings, valid_df, _FILE_ID),
        lambda: failures.write(failed_df, failures.next_number()),
    )
    loaded_counts_df = readings.read().groupBy("file_name").count()
    return validation_df.join(loaded_counts_df, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        "n_bad",
        "first_bad_seq",
        "coalesce(count, 0) AS n_loaded",
    )


def ingest_sensor_folder(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Monitor a directory for sensor text files and append each file's readings once."""
    lines_df = read_text_stream(spark, source, in_any_order=True).select(
        "file_name", "line"
    )
    readings = AppendOutput(
        parse_valid_lines(lines_df, SENSOR_LINE), f"{output}/readings"
    )
    quarantine_writer = quarantine_invalid_lines(lines_df, SENSOR_LINE, output)
    run_streams(
        spark,
        checkpoint,
        every,
        readings=readings.writer(),
        quarantine=quarantine_writer,
    )
    return readings.read()


def ingest_sensor_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Consume the sensor topic, writing each message once to a typed table or to quarantine."""
    consumer = TopicConsumer(spark, source, output, checkpoint)
    readings = BatchLog(
        spark, f"{output}/readings", decode_valid_messages(consumer.messages).schema
    )
    run_streams(spark, checkpoint, every, readings=consumer.writer(readings.append))
    return _union_with_quarantine(readings.read(), consumer.quarantine.read())


def unify_sources(
    spark: SparkSession, files: str, topic: str, devices: str, output: str
) -> DataFrame:
    """Union readings from the file, topic and device feeds into one table labelled by source."""
    readings_df = union_reading_sources(
        read_parquet(spark, files, FILE_LINES_SCHEMA),
        read_parquet(spark, topic, MESSAGES_SCHEMA),
        read_parquet(spark, devices, DEVICE_FEED_SCHEMA),
    )
    return publish_table(readings_df, output)


def resume_consumer_groups(
    spark: SparkSession, topic: str, offsets: str, output: str
) -> DataFrame:
    """Deliver pending messages to each consumer group before committing its new offsets.

    ``offsets`` holds the starting offsets for the first run; later runs resume from those committed
    under ``output``. A group with no offset for a partition starts at the end of that partition.
    """
    messages_df = read_parquet(spark, topic, MESSAGES_SCHEMA)
    schema = f"{OFFSETS_SCHEMA}, n_received bigint, first_offset bigint"
    offsets_table = SnapshotTable(spark, f"{output}/offsets", schema)
    batch_id = offsets_table.next_number()
    offsets_df = (
        offsets_table.read()
        if batch_id
        else read_parquet(spark, offsets, OFFSETS_SCHEMA)
    )
    offsets_df = offsets_df.select("consumer_group", "msg_partition", "next_offset")

    pending_df = get_pending_messages(messages_df, offsets_df)
    received_log = BatchLog(spark, f"{output}/received", pending_df.schema)
    received_log.append(pending_df, batch_id)
    offsets_table.write(
        compute_next_offsets(
            messages_df, offsets_df, received_log.read_batches([batch_id])
        ),
        batch_id,
    )
    return offsets_table.read()


def load_from_source(
    spark: SparkSession,
    source: type[DataSource],
    options: Mapping[str, str],
    output: str,
    checkpoint: str,
    cancel_after: int | None = None,
) -> DataFrame:
    """Append valid readings from a custom streaming data source to a table.

    Runs until the source is exhausted or ``cancel_after`` batches have completed. The next run
    resumes from the checkpoint.
    """
    spark.dataSource.register(source)
    stream_df = spark.readStream.format(source.name()).options(**options).load()
    readings = AppendOutput(filter_valid_readings(stream_df), f"{output}/readings")
    run_rate_limited_stream(readings.writer(), f"{checkpoint}/readings", cancel_after)
    return readings.read()


def load_archive(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    batches: int = 3,
    cancel_after: int | None = None,
) -> DataFrame:
    """Load an archive of readings in a given number of batches, with the option to pause."""
    options = {
        "path": StoragePath(spark, source).uri(),
        "positions": StoragePath(spark, f"{checkpoint}/positions").uri(),
        "batches": str(batches),
        "cores": str(spark.sparkContext.defaultParallelism),
    }
    return load_from_source(
        spark, ArchiveDataSource, options, output, checkpoint, cancel_after
    )


def _open_ingest_tables(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> tuple[BatchLog, SnapshotTable]:
    readings_schema = f"{_LINEAGE_SCHEMA}, sensor_id string, ts bigint, temperature double, raw_line string"
    quarantine_schema = f"{_NUMBERED_LINES_SCHEMA}, outcome string"
    return BatchLog(spark, table_path, readings_schema), SnapshotTable(
        spark, quarantine_path, quarantine_schema
    )


def _anti_join(df: DataFrame, existing_df: DataFrame, key_expr: str) -> DataFrame:
    """Return rows of ``df`` with no match in ``existing_df`` on the SQL expression ``key_expr``."""
    keys_df = existing_df.selectExpr(f"{key_expr} AS _id").distinct()
    return join_aggregate(
        df.selectExpr("*", f"{key_expr} AS _id"), keys_df, ["_id"], "anti"
    ).drop("_id")


def _append_missing(table: BatchLog, df: DataFrame, key_expr: str) -> None:
    batch_id = table.next_number()
    table.append(_anti_join(df, table.read(), key_expr) if batch_id else df, batch_id)


def _union_with_quarantine(
    readings_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    valid_df = readings_df.withColumn("outcome", F.lit("ok"))
    return valid_df.unionByName(quarantine_df, allowMissingColumns=True)
