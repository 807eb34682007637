"""Timestamps at the int64 limits do not fail queries or affect other sensors' results."""

import shutil

import pytest

from heatline.plans import alerts, fleet, learning, watermarks, windows
from heatline.sources.tables import table_path
from tests.comparing import assert_same_table, run_cases_concurrently
from tests.odd_feeds import START, START_MS, write_rows

EXTREME_TIMES_MS = [-(2**63), -(2**63) + 1, START_MS * 10**6, 2**63 - 2, 2**63 - 1]
NORMAL_TIMES_MS = [
    START_MS + days * 86_400_000 + ms for days in (3, 0) for ms in (0, 7_000, 200_000)
]

QUERIES = [
    windows.tumbling_min_temperature,
    windows.sliding_min_temperature,
    windows.session_incremental_merge,
    windows.window_rollup_stream,
    watermarks.late_readings_per_sensor_stream,
    alerts.silence_backfill,
    alerts.alert_daily_summary,
    alerts.shared_outage_groups,
    fleet.high_temperature_episodes,
    fleet.sensor_health_summary,
    fleet.hottest_sensors_hourly,
    fleet.temperature_trend_fit,
    fleet.heat_exposure_hourly,
    fleet.resampled_temperature,
    learning.overheat_prediction,
]


def write_sensor_readings(data_dir, sensor_id, first_seq, timestamps_ms):
    rows = [
        (seq, START, sensor_id, ms, 29.5 + seq % 3)
        for seq, ms in enumerate(timestamps_ms, first_seq)
    ]
    path = f"{table_path(data_dir, 'sensor_readings')}/{sensor_id}.parquet"
    write_rows(path, "seq arrived_at sensor_id ts_ms temperature", rows)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    clean_dir = tmp_path_factory.mktemp("clean")
    mixed_dir = tmp_path_factory.mktemp("mixed")
    (clean_dir / "sensor_readings.parquet").mkdir()
    write_sensor_readings(clean_dir, "ordinary", 0, NORMAL_TIMES_MS)
    shutil.copytree(clean_dir, mixed_dir, dirs_exist_ok=True)
    write_sensor_readings(mixed_dir, "extreme", 100, EXTREME_TIMES_MS)

    def run(session, query):
        return [
            query(session, str(data_dir)).toArrow()
            for data_dir in (clean_dir, mixed_dir)
        ]

    yield from run_cases_concurrently(request, spark, "query", run)


@pytest.mark.parametrize("query", QUERIES)
def test_extreme_timestamps_do_not_affect_other_sensors(results, query):
    clean_result, mixed_result = results[query].result()
    assert clean_result.num_rows
    is_ordinary = [
        sensor_id == "ordinary" for sensor_id in mixed_result["sensor_id"].to_pylist()
    ]
    assert_same_table(mixed_result.filter(is_ordinary), clean_result)
