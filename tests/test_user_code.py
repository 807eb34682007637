"""Tests for user-defined reductions, timer handlers and column names."""

import pytest
from pyspark.sql import functions as F

from heatline.jobs import custom
from heatline.operators.fields import ColumnNames
from heatline.operators.reductions import Reduction, fold_in_order
from heatline.operators.rising import find_streak_alerts, with_turn
from heatline.operators.rolling import with_rolling_minimum
from heatline.operators.windows import CountWindows, with_count_windows
from heatline.streaming.timers import TimerHandler
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import START_MS
from tests.stages import capture_stages

CONCAT_DIGITS_REDUCTION = Reduction(
    lambda value: F.struct(value.cast("int").cast("string").alias("digits")),
    lambda left, right: F.struct(F.concat(left.digits, right.digits).alias("digits")),
)


def test_fold_preserves_order_across_chunks_of_large_group(spark):
    record = CONCAT_DIGITS_REDUCTION.start(F.col("id")).alias("record")
    partials_df = spark.range(100).select(
        F.expr("id place"), F.expr("0 key"), F.expr("1L n"), record
    )
    folded_df = fold_in_order(partials_df, ["key"], CONCAT_DIGITS_REDUCTION, fan_in=7)
    assert collect_sorted_rows(folded_df, "n", "record.digits") == [
        (100, "".join(map(str, range(100))))
    ]


def test_partial_aggregates_persist_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        custom.reduce_stream,
        reduction=CONCAT_DIGITS_REDUCTION,
        window_ms=10,
        group_size=3,
    )
    harness.readings([(0, "s", 0, 1.0), (1, "s", 10, 2.0)]).run()
    assert collect_sorted_rows(
        harness.readings([(2, "s", 9, 3.0), (3, "s", 10, 4.0)]).run()
    ) == [
        ("count", "s", 1, 3, "123"),
        ("key", "s", 0, 4, "1234"),
        ("time", "s", 0, 2, "13"),
        ("time", "s", 10, 2, "24"),
    ]


@pytest.mark.parametrize(
    "size, windows", [(1, "1 2 2 3 4 5 6"), (3, "122 345"), (8, "")]
)
def test_reduction_handles_edge_case_rows_and_empty_batches(
    spark, tmp_path, size, windows
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        custom.reduce_stream,
        reduction=CONCAT_DIGITS_REDUCTION,
        group_size=size,
    )
    harness.readings(
        [(0, "", 0, 7.0), (1, "s", 0, 1.0), *[(2, "s", START_MS, 2.0)] * 2]
    ).run()
    harness.readings([(3, None, 0, 9.0), (4, "s", None, 9.0), (5, "s", 0, None)]).run()
    harness.readings([(6, "s", 1, 3.0)]).run()
    groups_df = harness.readings(
        [(7, "s", START_MS, 4.0), (8, "s", -1, 5.0), (9, "s", 2, 6.0)]
    ).run()
    assert collect_sorted_rows(groups_df) == [
        *[("count", "", 1, 1, "7")] * (size == 1),
        *[
            ("count", "s", window_id, size, digits)
            for window_id, digits in enumerate(windows.split(), 1)
        ],
        ("key", "", 0, 1, "7"),
        ("key", "s", 0, 7, "1223456"),
        ("time", "", 0, 1, "7"),
        ("time", "s", -5_000, 1, "5"),
        ("time", "s", 0, 3, "136"),
        ("time", "s", START_MS, 3, "224"),
    ]


def test_hot_key_is_reduced_per_block_without_reshuffling(
    spark, all_keys_hot, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(seq, "s", seq * 100, float(seq % 10)) for seq in range(3_002)]
    harness = StreamingJobHarness(
        spark, tmp_path, custom.reduce_stream, reduction=CONCAT_DIGITS_REDUCTION
    )
    harness.readings(rows[:2]).run()
    stages = capture_stages(spark, harness.readings(rows[2:]).run)
    assert sum(stage.shuffled >= 3_000 for stage in stages) == 1
    groups_df = harness.run()
    assert collect_sorted_rows(groups_df.where("scope = 'key'"), "digits") == [
        ("0123456789" * 300 + "01",)
    ]
    assert collect_sorted_rows(
        groups_df.where("scope = 'count'"), "window_id", "digits"
    ) == [*enumerate(["01234", "56789"] * 300, 1)]
    assert (
        sum(stage.shuffled for stage in capture_stages(spark, groups_df.collect)) < 600
    )


def test_handler_sets_multiple_timers_and_clears_state(spark, tmp_path):
    class ReadingCountHandler(TimerHandler):
        """Emit a key's reading count 10 and 20 seconds after its first reading, then reset its state."""

        state_schema, output_schema, run_ms = (
            "n long",
            "id string, second long, n long",
            1_000,
        )

        def on_run(self, run, context):
            if not context.state.exists():
                context.timers.update({run.first_ms + 10_000, run.first_ms + 20_000})
            context.state.update((run.n + (context.state.get() or [0])[0],))
            return []

        def on_timer(self, time_ms, context):
            yield context.key, (time_ms - START_MS) // 1_000, context.state.get()[0]
            if not context.timers:
                context.state.clear()

    harness = StreamingJobHarness(
        spark, tmp_path, custom.run_timer_handler, handler=ReadingCountHandler()
    )
    assert harness.arrivals(("a", 0), ("a", 0.5), ("b", 10)).run().isEmpty()
    assert collect_sorted_rows(harness.arrivals(("a", 10), ("b", 11)).run()) == [
        ("a", 10, 3)
    ]
    assert collect_sorted_rows(harness.arrivals(("a", 21), ("c", 35)).run()) == [
        ("a", 10, 3),
        ("a", 20, 3),
        ("a", 31, 1),
        ("b", 20, 2),
        ("b", 30, 2),
    ]


def test_operators_accept_custom_column_names(spark):
    column_names = ColumnNames(key="shop", order="sale", time="at", value="price")
    raw_df = spark.sql("VALUES (1, 1, 0L, 5D), (1, 2, 9L, 6D), (1, 3, 20L, 2D)")
    sales_df = raw_df.toDF("shop", "sale", "at", "price")
    assert collect_sorted_rows(
        with_rolling_minimum(sales_df, column_names), "min_sale"
    ) == [(1,), (1,), (3,)]
    totals_df = with_count_windows(
        sales_df, column_names, total=CountWindows.rounded_sum(2, 1)
    )
    assert collect_sorted_rows(totals_df, "sale", "total") == [(1, 5), (2, 11), (3, 8)]
    assert collect_sorted_rows(
        find_streak_alerts(with_turn(sales_df, column_names), 10, column_names)
    ) == [(1, 0, 10, 5, 6)]
