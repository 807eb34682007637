"""Tests for streaming window finalization, late and duplicate data, and session merging."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from heatline.functions.clock import DAY_MS
from heatline.jobs import transforms, watermarks, windows
from heatline.operators.lateness import merge_events_into_totals, window_totals
from heatline.operators.time_ranges import TimeRanges
from heatline.plans import shared_sql as sql
from heatline.plans.watermarks import watermark_window_sum_stream
from heatline.plans.windows import wall_clock_windows_stream
from tests.comparing import collect_sorted_rows, run_sql
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import START, START_MS, write_rows


def test_sessions_merge_at_gap_boundary_and_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, windows.reduce_probe_sessions, lateness_ms=5_000
    )
    assert harness.lines("p_1500_1", "p_2001_2").run().isEmpty()
    closed_sessions = [
        ("p", 1_000, 2_000, 2, 5.0, 1_501),
        ("p", 2_001, 2_501, 1, 2.0, 2_001),
    ]
    assert (
        collect_sorted_rows(harness.lines("p_1000_4", "p_9000_8").run())
        == closed_sessions
    )
    assert collect_sorted_rows(harness.run(end_of_input=True)) == [
        *closed_sessions,
        ("p", 9_000, 9_500, 1, 8.0, 9_000),
    ]


def test_hot_key_sessions_merge_across_blocks(spark, all_keys_hot, tmp_path):
    lines = [f"p_{step * 500 + step // 1_000}_1" for step in range(2_000)]
    harness = StreamingJobHarness(
        spark, tmp_path, windows.reduce_probe_sessions, lateness_ms=10**9
    )
    harness.lines(*lines[::2]).run()
    sessions_df = harness.lines(*lines[1::2]).run(end_of_input=True)
    assert collect_sorted_rows(sessions_df, "start_ms", "n") == [
        (0, 1_000),
        (500_001, 1_000),
    ]


def test_periodic_watermark_closes_each_window_once(spark, any_state_store, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, watermarks.sum_keyed_windows, delay_ms=1_000
    )
    first_window = ("A", 0, 5_000, 2, 5_000)
    assert collect_sorted_rows(
        harness.lines("A-1", "A-4999", "", "A", "B-6000").run()
    ) == [first_window]
    totals_df = harness.lines("A-2", "B-5000").run(end_of_input=True)
    assert collect_sorted_rows(totals_df) == [
        first_window,
        ("B", 5_000, 10_000, 2, 11_000),
    ]
    assert collect_sorted_rows(harness.table("quarantine"), "line") == [("A",)]


def test_periodic_watermark_drops_only_late_events(spark, any_dir):
    expected_bounds = run_sql(
        any_dir,
        f"""WITH {sql.KEY_EVENTS}
        SELECT event_key, start_ms, count(*) AS n, sum(ts_ms)::BIGINT AS ts_sum,
            count(*) FILTER (start_ms + 5000 <= front - 60000) AS n_late
        FROM key_events GROUP BY ALL""",
    )
    totals = {
        row[:2]: row[3:]
        for row in watermark_window_sum_stream(spark, any_dir).collect()
    }
    for window in expected_bounds.to_pylist():
        n, ts_sum = totals.pop((window["event_key"], window["start_ms"]), (0, 0))
        assert window["n"] - window["n_late"] <= n <= window["n"]
        assert n < window["n"] or ts_sum == window["ts_sum"]
    assert not totals


def test_only_marker_events_close_windows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, watermarks.sum_marked_windows)
    assert harness.lines("B-1", "B-99000").run().isEmpty()
    assert collect_sorted_rows(harness.lines("B-2", "A-6000", "B-3").run()) == [
        ("B", 0, 2, 3)
    ]


def test_rejects_events_after_end_of_input(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, watermarks.count_letter_windows)
    assert collect_sorted_rows(harness.lines("A_1").run(end_of_input=True)) == [
        ("A", 0, 1)
    ]
    with pytest.raises(StreamingQueryException, match="was closed"):
        harness.lines("A_2").run()


def test_timestamp_sum_stays_exact_beyond_64_bits(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "'A' AS event_key", "9999999999999 AS ts_ms"
    )
    merged_df = merge_events_into_totals(
        window_totals(events_df, 5_000), events_df, 5_000
    )
    assert collect_sorted_rows(merged_df, "n", "ts_sum") == [
        (2_000_000, 2_000_000 * 9_999_999_999_999)
    ]


def test_sliding_windows_close_after_allowed_lateness(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, windows.reduce_probe_windows, lateness_ms=1_000
    )
    for line in ("p_11000_1", "q_90000_1", "q_90000_1", "p_11000_1"):
        result_df = harness.lines(line).run()
    assert collect_sorted_rows(result_df.where("probe_id = 'p'"), "start_ms", "n") == [
        (8_000, 1),
        (10_000, 1),
    ]


def test_minute_windows_roll_up_into_hours(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, windows.roll_up_windows, lateness_ms=60_000
    )
    harness.readings([(0, "s", 1, 9.0), (1, "s", 5_000, 4.0)]).run()
    assert collect_sorted_rows(
        harness.readings([(2, "s", 2, 3.0), (3, "s", 60_000, 2.0)]).run()
    ) == [
        ("hour", "s", 0, 4, 3, 2.0, 4.0),
        ("minute", "s", 0, 3, 2, 3.0, 4.0),
        ("minute", "s", 60_000, 1, 1, 2.0, 2.0),
    ]


def test_deduplicates_readings_within_allowed_lateness(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, transforms.drop_resent_readings, lateness_ms=1_000
    )
    harness.readings([(1, "s", 5_000, 2.0), (0, "s", 5_000, 1.0)]).run()
    deduplicated_df = harness.readings(
        [(2, "s", 5_000, 3.0), (3, "s", 4_500, 4.0)]
    ).run()
    assert collect_sorted_rows(deduplicated_df, "seq", "temperature") == [
        (0, 1.0),
        (3, 4.0),
    ]


def test_deduplicates_readings_regardless_of_age(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, transforms.drop_resent_readings)
    harness.readings(
        [(1, "s", -5, 2.0), (0, "s", -5, 1.0), (2, "s", START_MS, 3.0)]
    ).run()
    harness.readings([(3, "s", START_MS + 10**10, 4.0)]).run()
    late_readings = [
        (4, "s", -5, 5.0),
        (5, "s", START_MS, 6.0),
        (6, "t", START_MS, 7.0),
    ]
    deduplicated_df = harness.readings(late_readings).run()
    assert collect_sorted_rows(deduplicated_df, "seq", "temperature") == [
        (0, 1.0),
        (2, 3.0),
        (3, 4.0),
        (6, 7.0),
    ]


def test_clock_reset_does_not_widen_history_scan(spark):
    timestamps_df = spark.sql(
        f"SELECT explode(array(5, 9, {START_MS}, {START_MS + 7})) AS ts_ms"
    )
    ranges = TimeRanges.covering(timestamps_df, "ts_ms", today=START_MS // DAY_MS)
    assert sorted(ranges.bounds) == [(5, 9), (START_MS, START_MS + 7)]
    assert timestamps_df.where(ranges.hold("ts_ms")).count() == 4
    assert timestamps_df.where(TimeRanges([]).hold("ts_ms")).isEmpty()


def test_late_data_merges_sessions_without_rewriting_unaffected_ones(spark, tmp_path):
    timestamps_by_day = [[0, 20_000, 50_000, 10**9], [10_000, 50_000]]
    rows = [
        (START + timedelta(day), "s", ts_ms, 1.0 - day)
        for day, timestamps in enumerate(timestamps_by_day)
        for ts_ms in timestamps
    ]
    source = tmp_path / "readings.parquet"
    output = tmp_path / "out"
    write_rows(source, "arrived_at sensor_id ts_ms temperature", rows)
    for day in (0, 1, 1, 0):
        date = START.date() + timedelta(day)
        sessions_df = windows.merge_day_into_sessions(
            spark, str(source), str(output), date
        )
    assert collect_sorted_rows(
        sessions_df, "start_ms", "end_ms", "n", "min_temperature"
    ) == [
        (0, 30_000, 3, 0.0),
        (50_000, 60_000, 2, 0.0),
        (10**9, 10**9 + 10_000, 1, 1.0),
    ]
    assert (
        spark.read.parquet(str(output / "sessions"))
        .where(f"start_ms = {10**9}")
        .count()
        == 1
    )


def test_merging_corrections_is_idempotent(spark, tmp_path):
    source = tmp_path / "lines.parquet"
    output = str(tmp_path / "out")
    write_rows(source, "seq line", list(enumerate(["A-1", "A-65000", "A-2", "B-3"])))
    with pytest.raises(FileNotFoundError):
        watermarks.correct_window_totals(spark, output)
    watermarks.publish_window_totals(spark, str(source), output)
    for _ in range(2):
        corrections_df = watermarks.correct_window_totals(spark, output)
        assert collect_sorted_rows(corrections_df) == [
            ("A", 0, 1, 1, 2, 3),
            ("B", 0, 0, 0, 1, 3),
        ]


def test_wall_clock_windows_count_each_line_once(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        f"""WITH {sql.LINE_READINGS}
        SELECT sensor_id, count(*), min(temperature) FROM line_readings GROUP BY ALL""",
    )
    result_df = wall_clock_windows_stream(spark, odd_dir)
    tumbling_by_sensor = result_df.where(
        "kind = 'tumbling' AND start_ms % 5000 = 0"
    ).groupBy("sensor_id")
    totals_df = tumbling_by_sensor.agg({"n": "sum", "min_temperature": "min"})
    assert collect_sorted_rows(
        totals_df, "sensor_id", "sum(n)", "min(min_temperature)"
    ) == sorted(tuple(row.values()) for row in expected.to_pylist())
    sliding_df = result_df.where("kind = 'sliding'")
    assert collect_sorted_rows(
        sliding_df.selectExpr("max(start_ms % 3000)", "count(DISTINCT sensor_id)")
    ) == [(0, expected.num_rows)]
