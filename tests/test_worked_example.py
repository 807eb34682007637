"""Tests for the operators against hand-computed results for eight sample readings."""

import pytest
from pyspark.sql import functions as F

from heatline.functions.formats import build_document_fields, record_text
from heatline.operators.fields import ColumnNames
from heatline.operators.curves import compute_heat_exposure, resample
from heatline.operators.keyed import get_latest_readings, apply_overrides
from heatline.operators.reports import clock_offsets
from heatline.operators.rising import find_streak_alerts, with_turn
from heatline.operators.rolling import with_rolling_minimum
from heatline.operators.routing import (
    has_prefix,
    merge_high_and_low,
    filter_by_tags,
    route_to_subscribers,
    with_tag,
    with_tags,
)
from heatline.operators.silence import silences
from heatline.operators.windows import (
    CountWindows,
    TimeWindows,
    compute_window_minima,
    with_count_windows,
)
from heatline.sources.literal import readings_from_list
from tests.comparing import collect_sorted_rows

# Sensor ID, event time in seconds and temperature. The second reading has the latest event time.
READINGS = [
    ("sensor_1", 199, 35.8),
    ("sensor_1", 287, 37.9),
    ("sensor_6", 201, 15.4),
    ("sensor_7", 202, 6.7),
    ("sensor_10", 205, 38.1),
    ("sensor_1", 207, 37.9),
    ("sensor_1", 208, 32.4),
    ("sensor_1", 209, 39),
]


@pytest.fixture(scope="module")
def readings(spark):
    return readings_from_list(spark, READINGS).withColumn("ts_ms", F.col("ts") * 1000)


@pytest.fixture(scope="module")
def first_sensor(readings):
    return readings.where("sensor_id = 'sensor_1'")


def collect_seqs(df):
    return [seq for (seq,) in collect_sorted_rows(df, "seq")]


def test_prefix_also_matches_longer_ids(readings):
    assert collect_seqs(readings.where(has_prefix("sensor_1"))) == [0, 1, 4, 5, 6, 7]


def test_split_by_tag_and_merge_preserves_all_readings(readings):
    tagged_df = with_tag(readings)
    assert collect_seqs(filter_by_tags(tagged_df, "low")) == [2, 3]
    assert collect_seqs(filter_by_tags(tagged_df, "high", "low")) == list(range(8))
    assert merge_high_and_low(tagged_df).count() == 8


def test_rolling_minimum_and_reduction(first_sensor):
    rolling_df = with_rolling_minimum(
        first_sensor, ColumnNames(time="ts"), reduced="reduced_ts"
    )
    assert collect_sorted_rows(
        rolling_df, "seq", "min_seq", "reduced_ts", "min_temperature"
    ) == [
        (0, 0, 199, 35.8),
        (1, 0, 288, 35.8),
        (5, 0, 208, 35.8),
        (6, 6, 209, 32.4),
        (7, 6, 210, 32.4),
    ]


def test_rolling_minimum_keeps_earlier_reading_on_tie(spark):
    tied_df = readings_from_list(spark, [("k", 1, 5), ("k", 2, 5)])
    rolling_df = with_rolling_minimum(tied_df, ColumnNames(time="ts"))
    assert collect_sorted_rows(rolling_df, "min_ts") == [(1,), (1,)]


def test_count_windows(readings):
    min_windows = CountWindows.minimum(5)
    sum_windows = CountWindows.rounded_sum(10, 2)
    windowed_df = with_count_windows(readings, lowest=min_windows, added=sum_windows)
    assert collect_sorted_rows(
        windowed_df.where(min_windows.ends_here()), "lowest"
    ) == [(32.4,)]
    assert collect_sorted_rows(
        windowed_df.where(sum_windows.ends_here()), "reading_no", "added"
    ) == [(2, 73.7), (4, 144)]


def test_time_windows(first_sensor):
    def collect_minima(windows):
        minima_df = compute_window_minima(first_sensor, windows, F.col("ts_ms"))
        return {
            row.start_ms // 1000: row.min_temperature for row in minima_df.collect()
        }

    assert collect_minima(TimeWindows(5_000)) == {195: 35.8, 205: 32.4, 285: 37.9}
    expected_sliding = {195: 35.8, 198: 35.8, 204: 32.4, 207: 32.4, 285: 37.9}
    assert collect_minima(TimeWindows(5_000, 3_000)) == expected_sliding
    assert collect_minima(TimeWindows(2_000, 4_000)) == {208: 32.4}


def test_latest_by_arrival_differs_from_latest_by_event_time(first_sensor):
    assert collect_sorted_rows(get_latest_readings(first_sensor)) == [
        ("sensor_1", 209_000, 39.0, 287_000, 37.9, True)
    ]


def test_positive_first_reading_counts_as_rise(readings):
    alerts_df = find_streak_alerts(with_turn(readings), 120_000)
    assert collect_sorted_rows(alerts_df, "alert_ms", "sensor_id") == [
        (321_000, "sensor_6"),
        (322_000, "sensor_7"),
        (325_000, "sensor_10"),
    ]


def test_emits_one_alert_per_inactivity_gap(first_sensor):
    alerts_df = silences(first_sensor, 60_000)
    assert collect_sorted_rows(alerts_df, "alert_ms", "resumed_ms") == [
        (269_000, 287_000),
        (347_000, None),
    ]


def test_text_and_json_output_formats(readings):
    fields = F.col("sensor_id"), F.col("ts"), F.col("temperature")
    serialized_cols = record_text(*fields), F.to_json(
        F.struct(*build_document_fields(*fields))
    )
    assert collect_sorted_rows(readings.where("seq = 7").select(*serialized_cols)) == [
        (
            "SensorReading(sensor_1,209,39.0)",
            '{"id":"sensor_1","ts":"209","temp":"39.0"}',
        )
    ]


def test_last_listed_override_takes_precedence(spark, first_sensor):
    base_df = readings_from_list(spark, [("sensor_1", 0, 1), ("other", 0, None)]).drop(
        "seq", "ts"
    )
    assert collect_sorted_rows(apply_overrides(base_df, first_sensor)) == [
        ("other", None, None, False),
        ("sensor_1", 209, 39.0, True),
    ]


def test_subscriber_receives_reading_once_when_multiple_tags_match(readings):
    tagged_df = with_tags(
        readings, {"hot": F.col("temperature") > 38, "ten": has_prefix("sensor_10")}
    )
    routed_df = route_to_subscribers(
        tagged_df, {"either": ["hot", "ten"], "one": ["ten"]}
    )
    assert collect_sorted_rows(routed_df, "subscriber", "seq", "tags") == [
        ("either", 4, ["hot", "ten"]),
        ("either", 7, ["hot"]),
        ("one", 4, ["hot", "ten"]),
    ]


def test_heat_exposure_is_time_weighted(first_sensor):
    exposure_df = compute_heat_exposure(
        first_sensor, threshold=35, period_ms=100_000, hold_ms=30_000
    )
    assert collect_sorted_rows(exposure_df, "start_ms", "covered_ms", "high_ms") == [
        (100_000, 1_000, 1_000),
        (200_000, 52_000, 51_000),
        (300_000, 17_000, 17_000),
    ]
    middle_period = exposure_df.where("start_ms = 200000").first()
    seconds_by_temperature = {35.8: 7, 37.9: 1 + 13, 32.4: 1, 39: 30}
    assert middle_period.mean_temperature == pytest.approx(
        sum(t * s for t, s in seconds_by_temperature.items()) / 52
    )
    assert middle_period.degree_minutes == pytest.approx(
        (0.8 * 7 + 2.9 * 14 + 4 * 30) / 60
    )


def test_resampling_interpolates_only_short_gaps(first_sensor):
    resampled = dict(
        collect_sorted_rows(
            resample(first_sensor, 4_000, gap_ms=8_000), "at_ms", "temperature"
        )
    )
    assert resampled == pytest.approx(
        {200_000: 36.0625, 204_000: 37.1125, 208_000: 32.4}
    )


@pytest.mark.parametrize(
    "one_delay, n_ahead, verdict", [(61, 0, "ok"), (-61, 1, "erratic")]
)
def test_clock_offset_is_robust_to_single_outlier(
    readings, one_delay, n_ahead, verdict
):
    delays = F.lit([one_delay, 60, 61, 10**9, -61, 60, 60, 60])
    arrived_at = F.timestamp_seconds(F.col("ts") + delays[F.col("seq")])
    assert collect_sorted_rows(
        clock_offsets(readings.withColumn("arrived_at", arrived_at), 60)
    ) == [
        ("sensor_1", -60, n_ahead, 0, verdict),
        ("sensor_10", 61, 1, 0, "fast"),
        ("sensor_6", -61, 0, 0, "slow"),
        ("sensor_7", -1e9, 0, 1, "reset"),
    ]
