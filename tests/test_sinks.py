"""Tests for table sinks, receivers, idempotent loads and scratch storage."""

import logging
import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from heatline.jobs import delivery, ingest, words
from heatline.scratch import materialize, new_scratch_dir, short_lived_scratch
from heatline.sinks.console import print_stream, print_table
from heatline.sinks.locations import StoragePath, ManagedDirectory
from heatline.sinks.receivers import ParquetReceiver, Receiver, deliver
from heatline.sinks.tables import RETIRED_FILE, BatchLog, SnapshotTable, publish_table
from heatline.sources.tables import table_path, read_readings_stream
from heatline.streaming.drills import FailingSink, make_failure_hook
from heatline.streaming.outputs import MERGE_BATCHES_SETTING
from heatline.streaming.runner import run_streams
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import write_rows


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty()
    log.append(spark.range(2), 0)
    log.append(spark.range(9), 0)
    with pytest.raises(PySparkException):
        log.append(spark.range(8).where("assert_true(id < 7) IS NULL"), 1)
    assert collect_sorted_rows(log.read()) == [(0,), (1,)]


def test_snapshot_cleanup_only_deletes_versions_from_current_run(spark, tmp_path):
    path = str(tmp_path / "table")
    SnapshotTable(spark, path, "id bigint").write(spark.range(1), 0)
    table = SnapshotTable(spark, path, "id bigint")
    for version in range(1, 13):
        table.write(spark.range(version, version + 1, 1, 1), version, {"mark": version})
    assert table.numbers() == [0, *range(3, 13)]
    assert [marker.parent.name for marker in tmp_path.rglob(RETIRED_FILE)] == [
        "version=0"
    ]
    assert collect_sorted_rows(table.read()) == [(12,)]
    assert (collect_sorted_rows(table.read(before=12)), table.marks(before=12)) == (
        [(11,)],
        {"mark": 11},
    )


def test_reading_totals_skips_compacted_batches(spark, tmp_path, settings):
    settings({MERGE_BATCHES_SETTING: 2})
    rare_words = [f"rare{n}" for n in range(5000)]
    harness = StreamingJobHarness(spark, tmp_path, words.track_word_totals)

    def assert_totals(totals_df, n_common, expected_dirs):
        assert dict(collect_sorted_rows(totals_df)) == dict.fromkeys(rare_words, 1) | {
            "common": n_common
        }
        assert {
            Path(file).parent.name for file in totals_df.inputFiles()
        } == expected_dirs

    assert_totals(harness.lines("common", " ".join(rare_words)).run(), 1, {"batch=0"})
    assert_totals(harness.lines("common").run(), 2, {"version=1"})
    assert_totals(
        harness.lose_last_commit().lines("common").run(), 3, {"version=1", "batch=2"}
    )
    # Deltas that are small relative to the table do not justify rewriting it.
    assert_totals(harness.lines("common").run(), 4, {"version=1", "batch=2", "batch=3"})
    assert harness.table("totals").count() == len(rare_words) + 4


def test_failed_publish_does_not_block_retry(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        publish_table(spark.range(8).where("assert_true(id < 7) IS NULL"), path)
    assert collect_sorted_rows(publish_table(spark.range(1), path)) == [(0,)]
    with pytest.raises(FileExistsError):
        publish_table(spark.range(2), path)


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(StoragePath(spark, str(tmp_path)))


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_dir(spark, "any")).is_relative_to(checkpoint_dir)
    retained_df = materialize(spark.range(3), "outside-the-block")
    with short_lived_scratch():
        assert materialize(retained_df, "inside-the-block").count() == 3
    assert not any(checkpoint_dir.glob("*/inside-the-block-*"))
    assert retained_df.count() == 3


def test_receiver_closes_without_commit_after_failed_write(spark, tmp_path):
    class FailingReceiver(Receiver):
        def open(self, part_id):
            (tmp_path / "opened").touch()

        def write(self, rows):
            raise OSError("refused")

        def close(self):
            (tmp_path / "closed").touch()

        def commit(self, batch_id, part_ids):
            (tmp_path / "committed").touch()

    with pytest.raises(PySparkException, match="refused"):
        deliver(spark.range(1, numPartitions=1), 0, FailingReceiver())
    assert sorted(path.name for path in tmp_path.iterdir()) == ["closed", "opened"]


def test_retried_task_does_not_duplicate_output(spark, tmp_path):
    for part_id in ("try/first", "try/second"):
        receiver = ParquetReceiver(tmp_path.as_uri())
        receiver.open(part_id)
        receiver.write(pa.record_batch({"id": [7]}))
        receiver.close()
    receiver.commit(0, ["try/second"])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(7, 0)]


def test_failed_delivery_exposes_no_partial_output(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, delivery.deliver_to_folder)
    harness.readings([(0, "s", 0, 1.0)]).run()
    with pytest.raises(StreamingQueryException):
        harness.readings([(1, "s", 0, 1.0), (2, "s", 0, 1.0)]).run(
            receiver_type=FailingSink
        )
    assert collect_sorted_rows(harness.table("received"), "seq") == [(0,)]
    assert collect_sorted_rows(harness.run(), "seq") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("last_written", ["log", "index", "store"])
def test_fan_out_recovers_from_failure_after_any_write(spark, tmp_path, last_written):
    harness = StreamingJobHarness(spark, tmp_path, delivery.fan_out_topic)
    with pytest.raises(StreamingQueryException):
        harness.messages((0, 0, b"s,1,5"), (1, 0, b"s,0,6")).run(
            on_written=make_failure_hook(last_written)
        )
    assert collect_sorted_rows(harness.run()) == [("s", 2, 2, 6.0)]


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (delivery.keep_last_values, "temperature_text", [("6.0",)]),
        (delivery.relay_topic, "msg_offset", [(0,), (1,)]),
        (ingest.ingest_sensor_topic, "outcome", [("no_payload",), ("ok",), ("ok",)]),
    ],
)
def test_deduplicates_redelivered_messages_across_batches(
    spark, tmp_path, job, column, expected
):
    old_msg = (0, 0, b"s,9,5")
    new_msg = (1, 60, b"s,1,6")
    invalid_msg = (2, 61, None)
    harness = StreamingJobHarness(spark, tmp_path, job)
    harness.messages(old_msg, new_msg, invalid_msg).run()
    assert (
        collect_sorted_rows(harness.messages(old_msg, invalid_msg).run(), column)
        == expected
    )
    assert harness.table("quarantine").count() == 1


def test_relay_accepts_messages_with_new_offset_or_timestamp(spark, tmp_path):
    first_msg, earlier_ts_msg, same_ts_msg, lower_offset_msg = [
        (offset, second, b"s,1,-0.0")
        for offset, second in [(5, 60), (9, 0), (7, 60), (1, 61)]
    ]
    harness = StreamingJobHarness(spark, tmp_path, delivery.relay_topic)
    harness.messages(first_msg).run()
    harness.messages(earlier_ts_msg, first_msg).run()
    log_df = harness.messages(
        earlier_ts_msg, same_ts_msg, same_ts_msg, lower_offset_msg
    ).run()
    assert collect_sorted_rows(log_df, "msg_offset", "record_text") == [
        (offset, "SensorReading(s,1,-0.0)") for offset in (1, 5, 7, 9)
    ]


@pytest.mark.parametrize("job", [ingest.ingest_sensor_lines, ingest.load_clean_files])
def test_incremental_load_appends_only_new_records(spark, tmp_path, job):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    batches = [[(0, "a", "s,1,1"), (1, "b", "broken")], [], [(2, "c", "s,1,1")]]
    for batch_id, rows in enumerate(batches):
        write_rows(source / f"{batch_id}.parquet", "seq file_name line", rows)
        job(spark, str(source), str(output))
    assert collect_sorted_rows(spark.read.parquet(str(output / "readings")), "seq") == [
        (0,),
        (2,),
    ]


def test_redelivered_line_does_not_overwrite_later_upsert(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, delivery.upsert_sensor_table)
    harness.lines("s,1,1").lines("s,0,2").run()
    shutil.copy(harness.source / "0.parquet", harness.source / "again.parquet")
    assert collect_sorted_rows(harness.run()) == [("s", 2.0, "inserted", 1)]


def test_resuming_consumer_groups_again_consumes_no_messages(spark, odd_dir, tmp_path):
    input_paths = [
        table_path(odd_dir, name) for name in ("sensor_topic", "topic_offsets")
    ]
    first_df, second_df = (
        ingest.resume_consumer_groups(spark, *input_paths, str(tmp_path))
        for _ in range(2)
    )
    offset_cols = "consumer_group", "msg_partition", "next_offset"
    assert collect_sorted_rows(second_df, *offset_cols) == collect_sorted_rows(
        first_df, *offset_cols
    )
    assert not first_df.where("n_received > 0").isEmpty()
    assert second_df.where("n_received > 0").isEmpty()


def test_print_table_includes_label(spark, capsys):
    print_table(spark.range(1), "first")
    assert "|first|0  |" in capsys.readouterr().out


def test_print_stream_writes_to_console(spark, tmp_path):
    def print_readings(spark, source, output, checkpoint):
        run_streams(
            spark,
            checkpoint,
            None,
            console=print_stream(read_readings_stream(spark, source)),
        )

    captured_out = spark._jvm.java.io.ByteArrayOutputStream()
    console = spark._jvm.scala.Console
    original_out = console.out()
    console_singleton = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    console_singleton.setOutDirect(spark._jvm.java.io.PrintStream(captured_out, True))
    try:
        StreamingJobHarness(spark, tmp_path, print_readings).readings(
            [(0, "s", 0, 1.0)]
        ).run()
    finally:
        console_singleton.setOutDirect(original_out)
    assert "|0|s|0|1.0|" in captured_out.toString().replace(" ", "")


def test_stream_logs_batch_progress(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "heatline")
    StreamingJobHarness(spark, tmp_path, ingest.ingest_sensor_folder).text(
        "s,1,2\ns,2,3"
    ).run()
    assert "readings: batch 0 read 2 rows" in caplog.text
