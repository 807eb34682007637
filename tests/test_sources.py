"""Tests for line parsing, Kafka topics, text files and the Python streaming source."""

import os

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from heatline.jobs.ingest import capture_text_files, import_text_files, load_archive
from heatline.jobs.windows import reduce_probe_windows
from heatline.sources.lines import KEY_LINE, SENSOR_LINE, parse_lines, parse_or_fail
from heatline.sources.topic import (
    decode_messages,
    from_kafka_records,
    build_kafka_options,
)
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import write_rows

# The malformed lines and payloads in this file are synthetic test data.
SENSOR_OUTCOMES = {
    "": "blank",
    " ": "too_few_fields",
    "s,1": "too_few_fields",
    ",,": "bad_time",
    "s, 1,2": "bad_time",
    "s,1.0,2": "bad_time",
    "s,9223372036854775808,2": "bad_time",
    "s,1,": "bad_temperature",
    "s,1,NaN": "bad_temperature",
    "s,1,1e999": "bad_temperature",
    "s,1,2f": "bad_temperature",
    "s,1,2\n": "bad_temperature",
    ",-1, .5e1 ,extra": "ok",
}
KEY_OUTCOMES = {
    "A": "too_few_fields",
    "A--1": "bad_time",
    f"A-{10**13}": "bad_time",
    "-0-x": "ok",
}


def make_lines_df(spark, lines):
    return spark.createDataFrame(pa.table({"line": list(lines)}))


@pytest.mark.parametrize(
    "line_format, outcomes", [(SENSOR_LINE, SENSOR_OUTCOMES), (KEY_LINE, KEY_OUTCOMES)]
)
def test_parse_lines_assigns_first_matching_outcome(spark, line_format, outcomes):
    parsed_df = parse_lines(make_lines_df(spark, outcomes), line_format)
    assert dict(collect_sorted_rows(parsed_df, "line", "outcome")) == outcomes


def test_strict_parsing_skips_empty_lines_and_reports_malformed_line(spark):
    assert collect_sorted_rows(
        parse_or_fail(make_lines_df(spark, ["", "s,1,2"]), SENSOR_LINE)
    ) == [("s", 1, 2.0)]
    with pytest.raises(
        SparkRuntimeException, match=r"Malformed line \(bad_time\): s,x,2"
    ):
        parse_or_fail(make_lines_df(spark, ["s,1,2", "s,x,2"]), SENSOR_LINE).collect()


def test_builds_kafka_options_from_topic_uri():
    assert build_kafka_options(
        "kafka://a:1,b:2/sensor?startingOffsets=earliest", "subscribe"
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "sensor",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        build_kafka_options("kafka://a:1", "topic")


def test_kafka_records_decode_like_stored_messages(spark):
    records_df = spark.sql(
        "SELECT 3 AS partition, timestamp_millis(0) AS timestamp, "
        "posexplode(array(binary('s,1,2'), x'ff', NULL)) AS (offset, value)"
    )
    decoded_df = decode_messages(from_kafka_records(records_df))
    assert collect_sorted_rows(decoded_df, "msg_offset", "outcome", "temperature") == [
        (0, "ok", 2.0),
        (1, "not_utf8", None),
        (2, "no_payload", None),
    ]


def test_lines_are_numbered_by_file_mtime_and_position(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    (tmp_path / "in").mkdir()
    lines = [f"line {number}" for number in range(400)]
    for mtime, (name, file_lines) in enumerate(
        {"z.txt": lines[:300], "a.txt": lines[300:]}.items(), 1
    ):
        (tmp_path / "in" / name).write_text("\r\n".join(file_lines))
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    imported_df = import_text_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert list(dict(collect_sorted_rows(imported_df, "seq", "line")).values()) == lines


def test_downstream_job_reads_captured_text_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, capture_text_files)
    harness.text("p_1500_1\np_100_2\n").run()
    harness.lose_last_commit().text("p_0_4")
    assert [line for _, line in collect_sorted_rows(harness.run(), "seq", "line")] == [
        "p_1500_1",
        "p_100_2",
        "p_0_4",
    ]
    job_paths = (
        str(harness.output),
        str(tmp_path / "windows"),
        str(tmp_path / "windows-state"),
    )
    windows_df = reduce_probe_windows(spark, *job_paths, window_ms=2_000)
    assert collect_sorted_rows(windows_df) == [("p", 0, 3, 7.0, 1_502)]


def test_multi_file_archive_load_resumes_after_cancellation(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    readings = [(seq * 10**15, "s", seq, 1.0) for seq in range(900)]
    for name, rows in {"a": readings[:700], "b": [], "c": readings[700:]}.items():
        write_rows(
            archive_dir / f"{name}.parquet", "seq sensor_id ts_ms temperature", rows
        )
    (archive_dir / "_SUCCESS").write_text("not a table")

    job_paths = str(archive_dir), str(tmp_path / "out"), str(tmp_path / "state")
    assert (
        0
        < load_archive(spark, *job_paths, batches=8, cancel_after=1).count()
        < len(readings)
    )
    assert collect_sorted_rows(load_archive(spark, *job_paths, batches=8)) == readings
    assert collect_sorted_rows(load_archive(spark, *job_paths, batches=8)) == readings
