"""Old files, repeated imports, out-of-order data, backlogs and bad timestamps cause no data loss."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from heatline.jobs import alerts, ingest, transforms, watermarks, windows, words
from heatline.sources.tables import MAX_BYTES_PER_BATCH_CONF, read_readings_stream
from heatline.streaming.intake import MAX_ROWS_PER_BATCH_SETTING, with_seq_ordering
from heatline.streaming.runner import run_streams
from tests.brute_force import make_readings
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import START_MS, generate_random_walk_readings


def test_text_file_is_read_regardless_of_age(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.ingest_sensor_folder)
    harness.text("a,1,1").run()
    loaded_df = harness.text("old,1,1").aged(days=8).text("c,1,1").run()
    assert collect_sorted_rows(loaded_df, "sensor_id") == [("a",), ("c",), ("old",)]


def test_parquet_file_is_read_regardless_of_age(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, words.track_word_totals)
    harness.lines("a").run()
    totals_df = harness.lines("old").aged(days=8).lines("c").run()
    assert collect_sorted_rows(totals_df, "word") == [("a",), ("c",), ("old",)]


@pytest.mark.parametrize("feeds", [("one", "one"), ("first", "second")])
def test_daily_imports_are_incremental_and_idempotent(spark, tmp_path, feeds):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    input_dir.mkdir()
    for name, text, feed in zip("za", ["a,1,1\nbroken", "c,1,1\nc,1,1\nbroken"], feeds):
        (input_dir / f"{name}.txt").write_text(text)
        for _ in range(2):
            ingest.import_text_files(spark, str(input_dir), str(tmp_path / feed))
            loaded_df = ingest.ingest_sensor_lines(
                spark, str(tmp_path / feed), table_dir
            )
    assert collect_sorted_rows(loaded_df, "sensor_id") == [
        (None,),
        (None,),
        ("a",),
        ("c",),
        ("c",),
    ]


def test_strict_load_ingests_new_file_with_reused_name(spark, tmp_path):
    input_file = tmp_path / "today.txt"
    feed_dir = str(tmp_path / "feed")
    table_dir = tmp_path / "table"
    for day in (1, 2):
        input_file.write_text(f"s,{day},1")
        os.utime(input_file, (day, day))
        ingest.import_text_files(spark, str(input_file), feed_dir)
        ingest.load_clean_files(spark, feed_dir, str(table_dir))
    assert collect_sorted_rows(
        spark.read.parquet(str(table_dir / "readings")), "ts"
    ) == [(1,), (2,)]


def test_topic_ingest_handles_out_of_order_batches(spark, tmp_path):
    messages = [
        (offset, offset, b"s,1,1" if offset % 3 else None) for offset in range(9)
    ]
    harness = StreamingJobHarness(spark, tmp_path, ingest.ingest_sensor_topic)
    for batch in (messages[:3], messages[6:], messages[2:7]):
        harness.messages(*batch).run()
    assert collect_sorted_rows(harness.lose_last_commit().run(), "msg_offset") == [
        (n,) for n in range(9)
    ]


def test_message_predating_silence_alert_goes_to_late_table(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, alerts.alert_on_silence)
    harness.messages((0, 0, b"s,1,5"), (9, 900, None)).run()
    assert collect_sorted_rows(
        harness.messages((4, 100, b"s,2,5")).run(), "last_ts"
    ) == [(1,)]
    assert collect_sorted_rows(harness.table("late"), "msg_offset") == [(4,)]


def test_out_of_order_rows_go_to_side_output(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, transforms.reduce_readings)
    harness.readings([(0, "s", 0, 5.0), (2, "s", 0, 4.0)]).run()
    records_df = harness.readings([(1, "s", 0, 1.0), (3, "s", 0, 9.0)]).run()
    assert collect_sorted_rows(records_df, "seq", "min_seq") == [(0, 0), (2, 2), (3, 2)]
    assert collect_sorted_rows(harness.table("out_of_order"), "seq") == [(1,)]


def test_splitting_backlog_by_arrival_order_preserves_results(
    spark, tmp_path, settings
):
    readings = make_readings(generate_random_walk_readings(300, seed=1))
    results = []
    for name, max_rows in {"whole": 300, "cut": 100}.items():
        settings({MAX_ROWS_PER_BATCH_SETTING: max_rows})
        harness = StreamingJobHarness(
            spark, tmp_path / name, transforms.reduce_readings
        )
        results.append(
            collect_sorted_rows(
                harness.readings(readings[1::2]).readings(readings[::2]).run()
            )
        )
    assert results[0] == results[1]
    batch_sizes = collect_sorted_rows(
        harness.table("records").groupBy("batch").count(), "count"
    )
    assert batch_sizes == [(pytest.approx(100, abs=2),)] * 3


def test_backlog_failure_retries_only_failed_sub_batch(spark, tmp_path, settings):
    settings({MAX_ROWS_PER_BATCH_SETTING: 2})
    calls = []

    def process_batch(batch_df, batch_id):
        calls.append(
            (batch_id, [seq for (seq,) in collect_sorted_rows(batch_df, "seq")])
        )
        assert len(calls) != 2

    def job(spark, source, output, checkpoint):
        batch_handler = with_seq_ordering(process_batch, output, checkpoint)
        writer = read_readings_stream(spark, source).writeStream.foreachBatch(
            batch_handler
        )
        run_streams(spark, checkpoint, None, slices_seen=writer)

    harness = StreamingJobHarness(spark, tmp_path, job).readings(
        [(seq, "s", 0, 1.0) for seq in range(4)]
    )
    with pytest.raises(StreamingQueryException):
        harness.run()
    harness.readings([(4, "s", 0, 1.0)]).run()
    assert calls == [(0, [0, 1]), (1, [2, 3]), (1, [2, 3]), (2, [4])]


def test_file_backlog_is_processed_in_multiple_batches(spark, tmp_path, settings):
    settings({MAX_BYTES_PER_BATCH_CONF: 1})
    harness = StreamingJobHarness(spark, tmp_path, transforms.split_high_and_low)
    for seq in range(3):
        harness.readings([(seq, "s", 0, 1.0)])
    assert harness.run().count() == 6
    assert collect_sorted_rows(harness.table("low"), "batch") == [(0,), (1,), (2,)]


def test_late_probe_readings_go_to_late_table(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, windows.reduce_probe_sessions)
    harness.lines("p_100000_1").run()
    sessions_df = harness.lines("p_39999_2", "p_40000_4").run(end_of_input=True)
    assert collect_sorted_rows(sessions_df, "start_ms") == [(40_000,), (100_000,)]
    assert collect_sorted_rows(harness.table("late"), "ts_ms") == [(39_999,)]


def test_logs_count_of_rows_dropped_by_watermark(spark, tmp_path, caplog):
    harness = StreamingJobHarness(spark, tmp_path, watermarks.sum_keyed_windows)
    harness.lines("A-900000").run()
    harness.lines("A-1", "B-1").run()
    assert "dropped 2 late rows" in caplog.text


@pytest.mark.parametrize(
    "job", [transforms.drop_resent_readings, windows.roll_up_windows]
)
def test_wrong_unit_timestamps_do_not_fail_stream_or_advance_watermark(
    spark, tmp_path, job
):
    invalid_timestamps = [-(2**63), START_MS * 10**3, START_MS * 10**6, 2**63 - 1]
    harness = StreamingJobHarness(spark, tmp_path, job, lateness_ms=60_000)
    harness.readings(
        [(seq, "extreme", ts, 1.0) for seq, ts in enumerate(invalid_timestamps)]
    ).run()
    harness.readings([(8, "a", START_MS, 1.0)]).run()
    result_df = harness.readings([(9, "b", START_MS, 1.0)]).run()
    assert set(collect_sorted_rows(result_df, "sensor_id")) == {("a",), ("b",)}
    assert collect_sorted_rows(harness.table("quarantine"), "ts_ms") == [
        (ts,) for ts in invalid_timestamps
    ]
