"""Test batch and streaming alert rules against their row-by-row reference implementations."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from heatline.jobs import alerts as jobs
from heatline.operators.graphs import connected_components
from heatline.operators.rising import find_streak_alerts, find_timer_alerts, with_turn
from heatline.plans import alerts as plans
from heatline.sinks.tables import RETIRED_FILE
from tests import brute_force
from tests.brute_force import to_dataframe, make_readings
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import START_MS, generate_random_walk_readings

INTERVAL_MS = 120_000
WHOLE_SECOND_STEPS_MS = [0, 1_000, 30_000, 60_000, 119_000, 120_000, 121_000]


def generate_time_ordered_readings(n, seed):
    rows = generate_random_walk_readings(
        n, seed, steps=WHOLE_SECOND_STEPS_MS, ids="abc"
    )
    return make_readings(sorted(rows, key=lambda row: row[1]))


def split_into_batches(readings, batch_size):
    return [
        readings[start : start + batch_size]
        for start in range(0, len(readings), batch_size)
    ]


def test_fired_timer_prevents_temperature_drop_from_cancelling_next_timer(spark):
    readings = to_dataframe(
        spark, make_readings([("s", 0, 1.0), ("s", 100, 2.0), ("s", 150, 1.5)])
    )
    assert collect_sorted_rows(find_timer_alerts(readings, 120), "alert_ms") == [
        (120,),
        (220,),
    ]
    assert collect_sorted_rows(
        find_streak_alerts(with_turn(readings), 120), "alert_ms"
    ) == [(120,)]


def test_temperature_drop_exactly_at_deadline_cancels_alert(spark):
    rows = [("at", 0, 1.0), ("at", 120, 0.5), ("after", 0, 1.0), ("after", 121, 0.5)]
    readings = to_dataframe(spark, make_readings(rows))
    assert collect_sorted_rows(find_timer_alerts(readings, 120), "sensor_id") == [
        ("after",)
    ]
    assert collect_sorted_rows(
        find_streak_alerts(with_turn(readings), 120), "sensor_id"
    ) == [("after",)]


def test_every_timer_in_long_chain_fires_despite_temperature_drops(spark):
    rows = [("s", 0, 1.0)]
    for step in range(1, 70):
        rows += [("s", step * 100, 2.0), ("s", step * 100 + 50, 1.0)]
    alerts = collect_sorted_rows(
        find_timer_alerts(to_dataframe(spark, make_readings(rows)), 120)
    )
    assert alerts == [("s", step * 100 + 120) for step in range(70)]


def test_batch_timer_alerts_match_brute_force(spark, any_dir):
    expected = brute_force.compute_timer_alerts(
        brute_force.load_valid_readings(any_dir), INTERVAL_MS
    )
    assert collect_sorted_rows(plans.rise_timer_alerts(spark, any_dir)) == expected


def test_timer_alerts_fire_as_watermark_advances(spark, tmp_path):
    readings = generate_time_ordered_readings(300, seed=4)
    expected = brute_force.compute_timer_alerts(readings, INTERVAL_MS)
    harness = StreamingJobHarness(
        spark, tmp_path, jobs.alert_on_rise_timers, lateness_ms=1_000
    )
    for batch in split_into_batches(readings, 100):
        watermark = batch[-1].ts_ms - 1_000
        due_alerts = [alert for alert in expected if alert[1] < watermark]
        assert collect_sorted_rows(harness.readings(batch).run()) == due_alerts
    assert (
        collect_sorted_rows(harness.lose_last_commit().run(end_of_input=True))
        == expected
    )


def test_streak_alerts_fire_as_watermark_advances(spark, tmp_path):
    readings = generate_time_ordered_readings(300, seed=5)
    expected = [
        (s, ms // 1000)
        for s, ms in brute_force.compute_streak_alerts(readings, INTERVAL_MS)
    ]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        jobs.alert_on_rising_streaks,
        lateness_ms=0,
        cap_at_arrival=False,
    )
    for batch in split_into_batches(readings, 75):
        harness.lines(
            *[f"{r.sensor_id},{r.ts_ms // 1000},{r.temperature}" for r in batch]
        )
        due_alerts = [
            alert
            for alert in expected
            if alert[1] * 1000 + INTERVAL_MS < batch[-1].ts_ms
        ]
        assert collect_sorted_rows(harness.run(), "sensor_id", "rise_ts") == due_alerts
    alerts = harness.lose_last_commit().run(end_of_input=True)
    assert collect_sorted_rows(alerts, "sensor_id", "rise_ts") == expected


def test_late_and_invalid_lines_are_routed_to_side_outputs(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, jobs.alert_on_rising_streaks, lateness_ms=10_000
    )
    harness.lines("s,100,1", "s,200,2").run()
    alerts = harness.lines("s,189,0", "s,10000000000,0", "s,x,0").run(end_of_input=True)
    assert collect_sorted_rows(alerts, "message") == [
        (
            "currentTime: 1970-01-01 00:03:40, Sensor id: s, continue increase time: 120000.",
        )
    ]
    assert collect_sorted_rows(harness.table("late"), "ts_ms") == [(189_000,)]
    assert collect_sorted_rows(harness.table("quarantine"), "outcome") == [
        ("bad_time",),
        ("time_out_of_range",),
    ]


def test_clock_skew_does_not_mark_other_sensors_late(spark, tmp_path):
    now = START_MS // 1000
    future_ts = START_MS // 1000 + 8 * 3600
    harness = StreamingJobHarness(
        spark, tmp_path, jobs.alert_on_rising_streaks, lateness_ms=0
    )
    harness.lines(f"fast,{future_ts},1").run()
    harness.lines(f"s,{now + 1},1", f"s,{now + 200},2", at_second=200)
    assert collect_sorted_rows(harness.run(), "sensor_id", "rise_ts") == [
        ("s", now + 1)
    ]
    assert collect_sorted_rows(harness.run(end_of_input=True), "sensor_id") == [
        ("fast",),
        ("s",),
    ]
    assert harness.table("late").isEmpty()


def test_only_readings_ahead_of_watermark_stay_buffered(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.alert_on_rising_streaks)

    def read_buffered_timestamps():
        batch_dirs = harness.checkpoint.glob("held_readings/batch=*")
        active_dirs = [
            str(batch_dir)
            for batch_dir in batch_dirs
            if not (batch_dir / RETIRED_FILE).exists()
        ]
        return [
            ms // 1000
            for (ms,) in collect_sorted_rows(
                spark.read.schema("ts_ms long").parquet(*active_dirs)
            )
        ]

    assert harness.lines("s,0,1", "s,100,2").run().isEmpty()
    assert collect_sorted_rows(harness.lines("t,181,0").run(), "alert_ts") == [(120,)]
    harness.lose_last_commit().lines("t,182,0").run()
    assert set(read_buffered_timestamps()) == {181, 182}
    for _ in range(2):
        assert collect_sorted_rows(harness.run(end_of_input=True), "alert_ts") == [
            (120,)
        ]
    assert read_buffered_timestamps() == []


def test_any_message_advances_silence_alert_clock(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.alert_on_silence)
    assert harness.messages((0, 0, b"s,1,5"), (1, 120, None)).run().isEmpty()
    assert collect_sorted_rows(
        harness.messages((2, 120.001, None)).run(), "sensor_id", "last_ts"
    ) == [("s", 1)]
    with_redelivery = harness.lose_last_commit().messages(
        (0, 0, b"s,1,5"), (3, 900, b"s,2,6")
    )
    assert collect_sorted_rows(with_redelivery.run(), "sensor_id", "last_ts") == [
        ("s", 1)
    ]


def test_wall_clock_alert_fires_on_idle_topic(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": 2})
    job = jobs.alert_on_silence_by_wall_clock
    harness = StreamingJobHarness(
        spark, tmp_path, job, interval_ms=500, every="200 milliseconds"
    )

    def wait_for_alerts(min_count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not job_future.done():
            if (
                any(harness.output.glob("alerts/batch=*"))
                and harness.table("alerts").count() >= min_count
            ):
                return collect_sorted_rows(
                    harness.table("alerts"), "sensor_id", "last_ts"
                )
            time.sleep(0.2)
        return job_future.result(timeout=0)

    harness.messages((1, 0, b"a,2,5"), (0, 0, b"a,1,5"), (2, 0, b"b,3,5"))
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(harness.run)
        try:
            assert wait_for_alerts(2) == [("a", 2), ("b", 3)]
            harness.messages((1, 0, b"a,2,5"), (3, 1, b"b,4,5"))
            assert wait_for_alerts(3) == [("a", 2), ("b", 3), ("b", 4)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_outage_groups_match_brute_force(spark, any_dir):
    expected = brute_force.outage_groups(brute_force.load_valid_readings(any_dir))
    assert collect_sorted_rows(plans.shared_outage_groups(spark, any_dir)) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1_000, node) for node in range(1_000, 1_300)]
    edges = spark.createDataFrame(pa.table(list(zip(*chain, *star)), ["a", "b"]))
    sizes = connected_components(edges).groupBy("component").count()
    assert collect_sorted_rows(sizes, "count") == [(151,), (300,)]
