"""Multi-output jobs write every table, and a rerun recovers from a partial failure."""

from datetime import timedelta

import pytest

from heatline.jobs import ingest, transforms, watermarks, windows
from heatline.jobs.retention import load_with_retention
from heatline.sinks.tables import RETIRED_FILE, SnapshotTable
from heatline.sources.lines import semicolons_to_commas
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import START, START_MS, write_rows

# Synthetic test lines. The last two are intentionally malformed.
LINES = [
    (0, "a", "sensor_1,5,31"),
    (1, "a", "sensor_2,6,30"),
    (2, "b", "sensor_1,7,29"),
    (3, "b", "s;8;1"),
    (4, "b", "broken"),
]


@pytest.fixture
def source(tmp_path):
    write_rows(tmp_path / "lines.parquet", "seq file_name line", LINES)
    return str(tmp_path / "lines.parquet")


@pytest.fixture
def stop_before(monkeypatch):
    """Return a helper that runs a job and injects a failure before it writes the given table."""

    def run_with_failure(table_name: str, job) -> None:
        original_write = SnapshotTable.write

        def failing_write(self, *args):
            if self.root.path.endswith(table_name):
                raise OSError("stopped")
            original_write(self, *args)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(SnapshotTable, "write", failing_write)
            job()

    return run_with_failure


def test_rerun_completes_partially_failed_transform(
    spark, source, tmp_path, stop_before
):
    def run_job():
        return transforms.transform_sensor_lines(spark, source, str(tmp_path))

    def read_rows(table_name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / table_name)), *columns
        )

    stop_before("merged", run_job)
    run_job()
    assert read_rows("rolling", "seq", "min_ts", "reduced_ts") == [
        (0, 5, 5),
        (1, 6, 6),
        (2, 7, 8),
    ]
    assert read_rows("high", "seq") == [(0,)]
    assert read_rows("low", "seq") == [(1,), (2,)]
    assert read_rows("union", "seq", "tag") == [(0, "high"), (1, "low"), (2, "low")]
    assert read_rows("merged", "temperature", "tag") == [
        (29, "low"),
        (30, "low"),
        (31, "high"),
    ]
    assert read_rows("prefixed", "seq") == [(0,), (2,)]
    assert read_rows("quarantine", "line") == [("broken",), ("s;8;1",)]
    assert run_job().count() == 3


def test_strict_load_records_first_bad_line_of_failed_file(spark, source, tmp_path):
    ingest.load_clean_files(spark, source, str(tmp_path))
    failed_df = spark.read.parquet(str(tmp_path / "failed_files"))
    assert collect_sorted_rows(failed_df, "file_name", "n_bad", "first_bad_seq") == [
        ("b", 2, 3)
    ]


def test_every_reading_is_either_on_time_or_late(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, watermarks.divert_late_readings)
    harness.readings([(0, "s", 100_000, 1.0)]).run()
    late_df = harness.readings(
        [(1, "s", 39_999, 1.0), (2, "s", 40_000, 1.0), (3, "t", 0, 1.0)]
    ).run()
    assert collect_sorted_rows(late_df, "seq") == [(1,)]
    assert collect_sorted_rows(harness.table("on_time"), "seq") == [(0,), (2,), (3,)]


def test_count_window_sizes_are_configurable(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, windows.window_sensor_lines)
    harness.lines("s,1,4", "s,2,2", "s,3,1")
    result_df = harness.run(group_size=2, window_size=2, window_slide=3).where(
        "kind LIKE 'count%'"
    )
    assert collect_sorted_rows(result_df, "window_id", "temperature") == [
        (2, 2.0),
        (3, 3.0),
    ]


def test_replayed_line_is_stored_in_exactly_one_table(
    spark, source, tmp_path, stop_before
):
    def load():
        return ingest.ingest_sensor_lines(spark, source, str(tmp_path))

    def replay():
        table_paths = str(tmp_path / "readings"), str(tmp_path / "quarantine")
        return ingest.replay_quarantine(spark, *table_paths, [semicolons_to_commas])

    load()
    stop_before("quarantine", replay)
    for job in (replay, replay, load):
        rows = collect_sorted_rows(job().where("seq > 1"), "seq", "outcome", "raw_line")
        assert rows == [
            (2, "ok", None),
            (3, "ok", "s;8;1"),
            (4, "too_few_fields", None),
        ]


def test_interrupted_or_repeated_load_counts_each_reading_once(
    spark, tmp_path, stop_before
):
    next_day = START + timedelta(1)
    hour_start_ms = START_MS - 3_000_000
    rows = [
        (0, START, START_MS),
        (1, next_day, START_MS + 1),
        (2, next_day, START_MS + 10**6),
    ]
    readings = [(*row, "s", row[0]) for row in rows]
    write_rows(tmp_path / "in", "seq arrived_at ts_ms sensor_id temperature", readings)

    def load(run_at):
        tiers_df = load_with_retention(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), run_at.date()
        )
        return collect_sorted_rows(
            tiers_df, "tier", "start_ms", "n", "mean_temperature"
        )

    assert load(START) == [("raw", START_MS, 1, 0)]
    stop_before("readings", lambda: load(next_day))
    for run_at in (next_day, next_day, START):
        assert load(run_at) == [
            ("hour", hour_start_ms, 2, 0.5),
            ("raw", START_MS + 10**6, 1, 2),
        ]
    assert (tmp_path / "out" / "readings" / "version=0" / RETIRED_FILE).exists()
