"""A streaming job that crashes after writing a batch produces no duplicates when it replays it."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heatline.jobs import (
    alerts,
    custom,
    delivery,
    ingest,
    transforms,
    watermarks,
    windows,
    words,
)
from heatline.operators.reductions import MAX_JUMP
from heatline.sources.tables import read_table
from heatline.streaming.replay import replay
from heatline.streaming.timers import PresenceHandler
from tests.comparing import assert_same_table, run_cases_concurrently
from tests.deliveries import delete_last_commits

TOPIC = {"order": "appended_at"}
TEXT = {"as_text": True}
CLOSING = {"closing": True}
ARRIVAL_ORDER_OPTIONS = {"order": "arrived_at"}

# Maps each job to its source table and replay options.
JOBS = {
    words.track_word_totals: ("text_lines", {}),
    partial(words.track_word_totals, text_files=True): ("text_lines", TEXT),
    words.track_word_occurrences: ("text_lines", {}),
    words.track_words_per_window: ("text_lines", {}),
    words.track_frequent_words: ("text_lines", {}),
    ingest.ingest_sensor_folder: ("sensor_lines", TEXT),
    ingest.ingest_sensor_topic: ("sensor_topic", TOPIC),
    transforms.split_high_and_low: ("sensor_readings", {}),
    transforms.reduce_readings: ("sensor_readings", {}),
    transforms.report_crossings: ("sensor_readings", {}),
    transforms.drop_resent_readings: ("sensor_readings", {}),
    windows.window_sensor_lines: ("sensor_lines", {}),
    windows.window_by_wall_clock: ("sensor_lines", {}),
    windows.reduce_probe_windows: ("probe_lines", {}),
    windows.reduce_probe_sessions: ("probe_lines", CLOSING),
    windows.roll_up_windows: ("sensor_readings", {}),
    watermarks.sum_keyed_windows: ("key_lines", CLOSING),
    watermarks.sum_marked_windows: ("key_lines", CLOSING),
    watermarks.divert_late_readings: ("sensor_readings", {}),
    alerts.alert_on_rising_streaks: ("sensor_lines", CLOSING),
    partial(custom.reduce_stream, reduction=MAX_JUMP): ("sensor_readings", {}),
    partial(custom.run_timer_handler, handler=PresenceHandler(120_000)): (
        "sensor_readings",
        ARRIVAL_ORDER_OPTIONS,
    ),
    delivery.relay_topic: ("sensor_topic", TOPIC),
    delivery.keep_last_values: ("sensor_topic", TOPIC),
    delivery.fan_out_topic: ("sensor_topic", TOPIC),
    delivery.upsert_sensor_table: ("sensor_lines", {}),
    delivery.deliver_to_folder: ("sensor_readings", {}),
}


def results_before_and_after_crashes(
    spark: SparkSession, job, data_dir: str
) -> list[tuple]:
    result_pairs = []

    def run_with_simulated_crash(spark, **kwargs):
        before = job(spark, **kwargs).toArrow()
        delete_last_commits(Path(kwargs["checkpoint"]))
        result_pairs.append((before, job(spark, **kwargs).toArrow()))

    table_name, options = JOBS[job]
    replay(read_table(spark, data_dir, table_name), run_with_simulated_crash, **options)
    return result_pairs


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    run_job = partial(results_before_and_after_crashes, data_dir=odd_dir)
    yield from run_cases_concurrently(request, spark, "job", run_job)


@pytest.mark.parametrize("job", JOBS)
def test_batch_replay_is_idempotent(results, job):
    for before, after in results[job].result():
        assert_same_table(after, before)
    assert after.num_rows
