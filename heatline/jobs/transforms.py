"""Rolling aggregation, routing and filtering jobs for sensor feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.defaults import HIGH_TEMPERATURE, SENSOR_PREFIX
from heatline.operators.fields import ColumnNames
from heatline.operators.rolling import threshold_crossings, with_rolling_minimum
from heatline.operators.routing import (
    HIGH,
    LOW,
    has_prefix,
    merge_high_and_low,
    filter_by_tags,
    union_all,
    union_labelled,
    with_tag,
)
from heatline.session import cached, run_concurrently
from heatline.sinks.tables import BatchLog, SnapshotTable
from heatline.sources.lines import SENSOR_LINE, get_invalid_lines, parse_valid_lines
from heatline.sources.tables import (
    FILE_LINES_SCHEMA,
    READING_SCHEMA,
    read_parquet,
    read_readings_stream,
)
from heatline.streaming.intake import with_seq_ordering
from heatline.streaming.outputs import BatchHandler, quarantine_invalid_times
from heatline.streaming.per_sensor import with_sensor_state
from heatline.streaming.resends import (
    append_first_arrivals,
    append_first_arrivals_within_watermark,
)
from heatline.streaming.runner import run_streams

BRANCH_SELECTIONS = {"high": [HIGH], "low": [LOW], "both": [HIGH, LOW]}


def transform_sensor_lines(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = HIGH_TEMPERATURE,
    prefix: str = SENSOR_PREFIX,
) -> DataFrame:
    """Parse sensor lines and write their rolling aggregates, high/low splits and merged outputs.

    The tables are ``rolling``, ``high``, ``low``, ``union``, ``merged``, ``prefixed`` and
    ``quarantine``. Returns ``rolling``, which also includes each reading's tag. Each run publishes
    a new version of all seven tables; after a failed run, only the missing ones are written.
    """
    lines = read_parquet(spark, source, FILE_LINES_SCHEMA)
    with cached(
        parse_valid_lines(lines.select("seq", "line"), SENSOR_LINE)
    ) as readings:
        rolling = with_rolling_minimum(
            readings, ColumnNames(time="ts"), reduced="reduced_ts"
        )
        tagged = with_tag(readings, threshold)
        high = filter_by_tags(tagged, HIGH)
        low = filter_by_tags(tagged, LOW)
        results = {
            "rolling": with_tag(rolling, threshold).withColumn(
                "has_prefix", has_prefix(prefix)
            ),
            "high": high,
            "low": low,
            "union": union_all(high, low),
            "merged": merge_high_and_low(tagged),
            "prefixed": readings.where(has_prefix(prefix)),
            "quarantine": get_invalid_lines(lines, SENSOR_LINE),
        }
        tables = {
            name: SnapshotTable(spark, f"{output}/{name}", results[name].schema)
            for name in results
        }
        version = min(table.next_number() for table in tables.values())
        pending = [name for name in results if not tables[name].has(version)]
        run_concurrently(
            spark,
            *[partial(tables[name].write, results[name], version) for name in pending],
        )
    return tables["rolling"].read()


def split_high_and_low(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    threshold: float = HIGH_TEMPERATURE,
    every: str | None = None,
) -> DataFrame:
    """Tag a stream of readings and route them to the ``high``, ``low`` and ``both`` tables."""
    tagged = with_tag(read_readings_stream(spark, source, in_any_order=True), threshold)
    tables = {
        name: BatchLog(spark, f"{output}/{name}", tagged.schema)
        for name in BRANCH_SELECTIONS
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_tasks = [
            partial(tables[name].append, filter_by_tags(batch_df, *tags), batch_id)
            for name, tags in BRANCH_SELECTIONS.items()
        ]
        with cached(batch_df):
            run_concurrently(batch_df.sparkSession, *append_tasks)

    run_streams(
        spark,
        checkpoint,
        every,
        selections=tagged.writeStream.foreachBatch(write_batch),
    )
    return union_labelled(
        "selection", **{name: table.read() for name, table in tables.items()}
    )


def reduce_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """For each streamed reading, append the sensor's running aggregate and minimum-temperature record."""
    schema = (
        "seq bigint, sensor_id string, reduced_ms bigint, min_seq bigint, min_ts_ms bigint, "
        "min_temperature double"
    )
    records_log = BatchLog(spark, f"{output}/records", schema)
    handler = with_sensor_state(
        spark,
        f"{checkpoint}/coldest_readings",
        remember_highest=F.expr("struct(-temperature, ~seq)"),
        operator=with_rolling_minimum,
        emit=records_log.append,
    )
    _run_ordered_stream(spark, source, output, checkpoint, every, handler)
    return records_log.read()


def report_crossings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    threshold: float = HIGH_TEMPERATURE,
    every: str | None = None,
) -> DataFrame:
    """Append a record whenever a sensor's temperature crosses the threshold in either direction."""
    schema = f"{READING_SCHEMA}, tag string, previous_temperature double"
    crossings_log = BatchLog(spark, f"{output}/crossings", schema)
    handler = with_sensor_state(
        spark,
        f"{checkpoint}/last_readings",
        remember_highest=F.col("seq"),
        operator=partial(threshold_crossings, threshold=threshold),
        emit=crossings_log.append,
    )
    _run_ordered_stream(spark, source, output, checkpoint, every, handler)
    return crossings_log.read()


def drop_resent_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness_ms: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate resent readings by sensor and event time, appending only the first arrival.

    Without ``lateness_ms``, duplicates are detected regardless of age. With it, readings behind the
    watermark are dropped and their count is logged, and out-of-range timestamps go to ``quarantine``.
    """
    schema = "sensor_id string, ts_ms bigint, seq bigint, temperature double"
    table = BatchLog(spark, f"{output}/readings", schema)
    if lateness_ms is None:
        handler = partial(append_first_arrivals, table)
        _run_ordered_stream(spark, source, output, checkpoint, every, handler)
    else:
        readings = read_readings_stream(spark, source)
        writer = append_first_arrivals_within_watermark(readings, table, lateness_ms)
        quarantine = quarantine_invalid_times(readings, output)
        run_streams(spark, checkpoint, every, readings=writer, quarantine=quarantine)
    return table.read()


def _run_ordered_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None,
    handler: BatchHandler,
) -> None:
    writer = read_readings_stream(spark, source).writeStream
    ordered_writer = writer.foreachBatch(with_seq_ordering(handler, output, checkpoint))
    run_streams(spark, checkpoint, every, readings=ordered_writer)
