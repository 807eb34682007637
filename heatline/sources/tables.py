"""Schemas and readers for the source tables."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

LINES_SCHEMA = "seq bigint, arrived_at timestamp, line string"
FILE_LINES_SCHEMA = "seq bigint, arrived_at timestamp, file_name string, line string"
READING_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"
DEVICE_FEED_SCHEMA = f"{READING_SCHEMA}, arrived_at timestamp"
MESSAGES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, appended_at timestamp, payload binary"
)
OFFSETS_SCHEMA = "consumer_group string, msg_partition bigint, next_offset bigint"
SENSOR_STATE_SCHEMA = "sensor_id string, temperature double"

MAX_BYTES_PER_BATCH_CONF = "spark.heatline.maxBytesPerBatch"
DEFAULT_MAX_BYTES_PER_BATCH = 64 << 30

SCHEMAS = {
    "sensor_readings": DEVICE_FEED_SCHEMA,
    "sensor_lines": FILE_LINES_SCHEMA,
    "sensor_topic": MESSAGES_SCHEMA,
    "topic_offsets": OFFSETS_SCHEMA,
    "sensor_state": SENSOR_STATE_SCHEMA,
    "probe_lines": LINES_SCHEMA,
    "key_lines": LINES_SCHEMA,
    "letter_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "mixed_values": "seq bigint, item_json string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, avoiding a schema inference job over the footers.

    Partition columns outside the schema, such as ``batch`` in an imported feed, are dropped.
    """
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def create_file_stream_reader(
    spark: SparkSession, in_any_order: bool
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age.

    Jobs that do not depend on file order can set ``in_any_order`` to process a backlog in
    size-limited batches. Otherwise each micro-batch reads all new files, so each set of files must
    arrive atomically: write it to a staging location, then rename it.
    """
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")
    if not in_any_order:
        return reader
    max_bytes = spark.conf.get(
        MAX_BYTES_PER_BATCH_CONF, str(DEFAULT_MAX_BYTES_PER_BATCH)
    )
    return reader.option("maxBytesPerTrigger", max_bytes)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, in_any_order: bool = False
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``; see `create_file_stream_reader`."""
    return create_file_stream_reader(spark, in_any_order).schema(schema).parquet(path)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer files than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def is_finite(column: Column) -> Column:
    """Return false for NaN and infinities, using a range check that is pushed down to Parquet."""
    return column.between(-sys.float_info.max, sys.float_info.max)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor ID and timestamp and a finite temperature."""
    has_required_fields = F.expr("sensor_id IS NOT NULL AND ts_ms IS NOT NULL")
    return readings.where(has_required_fields & is_finite(F.col("temperature")))


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid readings from the device feed at ``path``."""
    return filter_valid_readings(read_parquet(spark, path, DEVICE_FEED_SCHEMA))


def load_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings from the device feed in ``data_dir``."""
    return read_readings(spark, table_path(data_dir, "sensor_readings"))


def read_readings_stream(
    spark: SparkSession, path: str, in_any_order: bool = False
) -> DataFrame:
    """Stream the valid readings from files arriving under ``path``."""
    return filter_valid_readings(
        read_parquet_stream(spark, path, READING_SCHEMA, in_any_order)
    )
