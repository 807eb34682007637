"""Jobs that run the keyed operators with user-supplied tables, reductions and handlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline import defaults
from heatline.functions.clock import epoch_ms
from heatline.operators.fields import SENSOR, ColumnNames
from heatline.operators.reductions import Reduction
from heatline.operators.rising import add_streak_alert, add_turning_point
from heatline.operators.rolling import (
    add_running_min,
    order_by_arrival,
    assign_row_numbers,
)
from heatline.operators.sessions import add_session_number
from heatline.operators.windows import CountWindows, add_count_windows
from heatline.scratch import materialize
from heatline.sinks.tables import BatchLog, publish_table
from heatline.sources.tables import (
    DEVICE_FEED_SCHEMA,
    READING_SCHEMA,
    is_finite,
    filter_valid_readings,
    read_parquet_stream,
)
from heatline.streaming.intake import with_seq_ordering
from heatline.streaming.reductions import GroupReductionSink
from heatline.streaming.runner import run_streams
from heatline.streaming.timers import TimerHandler, apply_timer_handler


def analyse_keyed_table(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    order: str,
    time: str,
    value: str,
    group_size: int = defaults.COUNT_GROUP_SIZE,
    window_size: int = defaults.COUNT_WINDOW_SIZE,
    window_slide: int = defaults.COUNT_WINDOW_SLIDE,
    gap_ms: int = defaults.SENSOR_SESSION_GAP_MS,
    interval_ms: int = defaults.ALERT_INTERVAL_MS,
) -> DataFrame:
    """Compute running minimums, count windows, sessions and rising alerts for any Parquet table.

    ``time`` names a timestamp or epoch-millisecond column, and the numeric ``order`` column breaks
    ties. Rows with a null in any of the four columns or a non-finite value are dropped; duplicates
    are kept. Each output row has its ``event_no`` within its key, the running ``min_<value>`` and
    corresponding ``min_<order>``, ``group_min`` and ``sliding_sum`` where a count window ends, its
    ``session_no``, and ``alert_ms`` if it starts a rise with no fall within the interval.
    """
    source_df = spark.read.parquet(source)
    fields = ColumnNames(key, "event_no", "event_ms", value)
    event_ms = epoch_ms(F.col(time), dict(source_df.dtypes)[time]).alias(fields.time)
    events_df = source_df.select(key, order, event_ms, F.col(value).cast("double"))
    valid_df = events_df.dropna().where(is_finite(F.col(value)))
    numbered_df = assign_row_numbers(
        valid_df, key, [fields.time, order, value], fields.order
    )

    windows = {
        "group_min": CountWindows.minimum(group_size),
        "sliding_sum": CountWindows.rounded_sum(window_size, window_slide),
    }
    ordered = order_by_arrival(materialize(numbered_df, "numbered-rows"), fields)
    ordered = add_running_min(
        add_count_windows(ordered, windows, fields), fields, order
    )
    ordered = add_streak_alert(add_turning_point(ordered, fields), interval_ms, fields)
    result_df = add_session_number(ordered, gap_ms, fields).rows.select(
        key,
        fields.order,
        order,
        *[F.col("lowest")[name].alias(f"min_{name}") for name in (value, order)],
        *[
            F.when(window.ends_here(), F.col(name)).alias(name)
            for name, window in windows.items()
        ],
        "session_no",
        "alert_ms",
    )
    return publish_table(result_df, output)


def reduce_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    reduction: Reduction,
    schema: str = READING_SCHEMA,
    fields: ColumnNames = SENSOR,
    window_ms: int = defaults.WINDOW_MS,
    group_size: int = defaults.COUNT_GROUP_SIZE,
    every: str | None = None,
) -> DataFrame:
    """Reduce a keyed stream in arrival order: per key, per time window and per full count window.

    Rows missing a key, order, time or finite value are dropped. No rows are treated as late.
    """
    events_df = read_parquet_stream(spark, source, schema).select(
        fields.key, F.col(fields.order).alias("seq"), fields.time, fields.value
    )
    events_df = events_df.dropna().where(is_finite(F.col(fields.value)))
    columns = ColumnNames(fields.key, "seq", fields.time, fields.value)
    sink = GroupReductionSink(
        events_df, output, checkpoint, reduction, columns, window_ms, group_size
    )
    writer = events_df.writeStream.foreachBatch(
        with_seq_ordering(sink.add, output, checkpoint)
    )
    run_streams(spark, checkpoint, every, records=writer)
    return sink.read()


def run_timer_handler(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    handler: TimerHandler,
    time: str = "arrived_at",
    schema: str = DEVICE_FEED_SCHEMA,
    every: str | None = None,
) -> DataFrame:
    """Run a handler on each sensor's readings and timers, and append its output to a table.

    Timers use the timestamp column ``time``. Any reading advances the clock; end of input does not.
    """
    result_df = apply_timer_handler(
        filter_valid_readings(read_parquet_stream(spark, source, schema)),
        handler,
        F.col(time),
    )
    table = BatchLog(spark, f"{output}/handled", result_df.schema)
    writer = result_df.writeStream.foreachBatch(table.append)
    run_streams(spark, checkpoint, every, emits_without_input=True, handled=writer)
    return table.read()
