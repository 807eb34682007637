"""Raw feed ingestion: per-file validation summaries, source unions and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.clock import SECOND_MS
from heatline.operators.routing import merge_branches
from heatline.sources.lines import SENSOR_LINE, get_invalid_lines, parse_valid_lines
from heatline.sources.tables import filter_valid_readings
from heatline.sources.topic import deduplicate_messages, decode_valid_messages


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Return each file's line count, and the count and first of its non-empty invalid lines."""
    line_counts = lines.groupBy("file_name").agg(F.expr("count(*) AS n_lines"))
    error_stats = (
        get_invalid_lines(lines.where("line != ''"), SENSOR_LINE)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_bad"),
            F.expr("min(struct(seq, outcome, line)) AS first_bad"),
        )
    )
    return line_counts.join(error_stats, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        "coalesce(n_bad, 0) AS n_bad",
        "first_bad.seq AS first_bad_seq",
        "first_bad.outcome AS first_bad_outcome",
        "first_bad.line AS first_bad_line",
    )


def union_reading_sources(
    lines: DataFrame, messages: DataFrame, readings: DataFrame
) -> DataFrame:
    """Union valid readings from all three sources, with millisecond times and lineage columns."""
    seq_origin_cols = ["0L AS origin_partition", "seq AS origin_position"]
    offset_origin_cols = [
        "msg_partition AS origin_partition",
        "msg_offset AS origin_position",
    ]
    ts_ms_sql = f"try_multiply(ts, {SECOND_MS}) AS ts_ms"
    return merge_branches(
        "origin",
        ["origin_partition", "origin_position", "sensor_id", "ts_ms", "temperature"],
        file=parse_valid_lines(lines, SENSOR_LINE).selectExpr(
            "*", ts_ms_sql, *seq_origin_cols
        ),
        topic=decode_valid_messages(deduplicate_messages(messages)).selectExpr(
            "*", *offset_origin_cols
        ),
        device=filter_valid_readings(readings).selectExpr("*", *seq_origin_cols),
    )


def get_pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each ``consumer_group``'s deduplicated messages at or after its ``next_offset``."""
    pending = messages.join(offsets, "msg_partition").where("msg_offset >= next_offset")
    return deduplicate_messages(pending.drop("next_offset"))


def compute_next_offsets(
    messages: DataFrame, offsets: DataFrame, received: DataFrame
) -> DataFrame:
    """Compute the ``next_offset`` after the ``received`` messages per consumer group and partition.

    Also returns ``n_received`` and ``first_offset``; ``n_received`` is null for a partition with a
    committed offset but no messages. A committed offset advances only past messages that were
    actually written. A partition that is new to a group starts at its end offset.
    """
    keys = ["consumer_group", "msg_partition"]
    consumer_groups = offsets.agg(F.collect_set("consumer_group")).scalar()
    end_offsets = messages.groupBy("msg_partition").agg(
        F.expr("max(msg_offset) + 1 AS end_offset")
    )
    subscriptions = end_offsets.withColumn("consumer_group", F.explode(consumer_groups))
    progress = received.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) + 1 AS reached_offset"),
    )
    return (
        subscriptions.join(offsets, keys, "full")
        .join(progress, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(reached_offset, next_offset, end_offset) AS next_offset",
            "IF(end_offset IS NULL, NULL, coalesce(n, 0)) AS n_received",
            "first_offset",
        )
    )
