"""Read and decode the sensor topic.

A topic location is either ``kafka://host:port[,host:port]/topic[?option=value]``, which requires
Spark's Kafka connector on the classpath, or a directory of Parquet files with the fetched messages.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.sources.lines import SENSOR_MESSAGE, parse_lines
from heatline.sources.tables import MESSAGES_SCHEMA, read_parquet_stream

MESSAGE_KEY_COLUMNS = ["msg_partition", "msg_offset"]
MESSAGE_ORDER_COLUMNS = ["appended_at", "msg_partition", "msg_offset"]


def is_kafka(location: str) -> bool:
    """Return whether ``location`` is a Kafka URL rather than a directory."""
    return location.startswith("kafka://")


def build_kafka_options(location: str, topic_option: str) -> dict[str, str]:
    """Build Kafka options. ``topic_option`` is ``subscribe`` for readers, ``topic`` for writers."""
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, got {location!r}.")
    base_options = {"kafka.bootstrap.servers": url.netloc, topic_option: topic}
    return base_options | dict(parse_qsl(url.query))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the stored message schema."""
    return records.selectExpr(
        "CAST(partition AS bigint) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS appended_at",
        "value AS payload",
    )


def read_topic_stream(
    spark: SparkSession, location: str, in_any_order: bool = False
) -> DataFrame:
    """Stream a topic's messages. With Kafka, the first run starts at the latest offsets."""
    if not is_kafka(location):
        return read_parquet_stream(spark, location, MESSAGES_SCHEMA, in_any_order)
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(location, "subscribe")
    )
    return from_kafka_records(reader.load())


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages caused by at-least-once delivery.

    Duplicates match in all columns. Apply this before decoding, as grouping turns -0.0 into 0.0.
    """
    return messages.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the payload fields and ``outcome``: ``no_payload``, ``not_utf8`` or the parse outcome."""
    lines = messages.withColumn(
        "line", F.expr("try_validate_utf8(CAST(payload AS string))")
    )
    outcome = F.expr(
        "CASE WHEN payload IS NULL THEN 'no_payload' WHEN line IS NULL THEN 'not_utf8' "
        "ELSE outcome END"
    )
    return (
        parse_lines(lines, SENSOR_MESSAGE).withColumn("outcome", outcome).drop("line")
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with each payload replaced by its decoded fields."""
    return decode_messages(messages).where("outcome = 'ok'").drop("payload", "outcome")
