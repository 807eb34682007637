"""Tests for the physical plan properties that determine whether a query scales to a large cluster."""

import re
from functools import partial

import pytest

from heatline.operators.rising import with_turn
from heatline.operators.windows import CountWindows, with_count_windows
from heatline.plans import (
    alerts,
    delivery,
    fleet,
    ingest,
    transforms,
    watermarks,
    windows,
    words,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (transforms.sensor_prefix_filter, 0),
        (transforms.high_low_merge, 0),
        (transforms.parity_lane_filter, 0),
        (ingest.mixed_value_typing, 0),
        (transforms.rolling_min_reading, 1),
        (words.rolling_word_count, 1),
        (windows.tumbling_min_temperature, 1),
        (windows.sliding_min_temperature, 1),
        (windows.probe_tumbling_reduce, 1),
        (windows.count_tumbling_min, 1),
        (windows.count_sliding_sum, 1),
        (alerts.rising_streak_backfill, 1),
        (delivery.latest_reading_per_sensor, 1),
    ],
)
def test_query_shuffles_at_most_once_and_avoids_python_udfs(plan_of, query, n_shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        alerts.rising_streak_backfill,
        windows.count_tumbling_min,
        windows.count_sliding_sum,
        fleet.resampled_temperature,
    ],
)
def test_chained_operators_on_hot_keys_share_one_shuffle(plan_of, all_keys_hot, query):
    plan = plan_of(query)
    assert "BroadcastHashJoin" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "operator", [with_turn, partial(with_count_windows, lowest=CountWindows.minimum(5))]
)
def test_table_with_hot_key_is_scanned_twice(spark, operator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(3_000).mapInArrow(count_rows, "id long")
    columns = (
        "id seq",
        "string(IF(id % 3 = 0, 0, id)) sensor_id",
        "id ts_ms",
        "sin(id) temperature",
    )
    assert len(operator(df.selectExpr(*columns)).toArrow()) == 3_000
    assert rows_read.value == 2 * 3_000


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(transforms.sensor_prefix_filter)
    assert "StringStartsWith(sensor_id,sensor_1)" in plan
    assert "arrived_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(fleet.hottest_sensors_hourly)
    )
    assert "TakeOrderedAndProject" in plan_of(words.document_top_words)


def test_global_watermark_is_computed_per_block(plan_of):
    plan = plan_of(watermarks.late_rows_bounded)
    assert re.search(r"windowspecdefinition\(_block#\w+, seq#", plan)
    assert "windowspecdefinition(seq#" not in plan
