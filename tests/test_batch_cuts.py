"""Jobs that manage their own state produce the same result regardless of micro-batch boundaries."""

import pytest

from heatline.jobs import alerts, transforms, watermarks, windows
from heatline.sources.tables import read_table
from heatline.streaming.replay import replay
from tests.comparing import assert_same_table, run_cases_concurrently

# Maps each job to its source table and the column that determines replay order.
JOBS = {
    windows.window_sensor_lines: ("sensor_lines", "seq"),
    windows.roll_up_windows: ("sensor_readings", "seq"),
    watermarks.sum_marked_windows: ("key_lines", "seq"),
    transforms.reduce_readings: ("sensor_readings", "seq"),
    alerts.alert_on_silence: ("sensor_topic", "appended_at"),
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    def run(session, job):
        table_name, order_column = JOBS[job]
        source_df = read_table(session, odd_dir, table_name)
        return [
            replay(source_df, job, n_deliveries=n, order=order_column).toArrow()
            for n in (1, 7)
        ]

    yield from run_cases_concurrently(request, spark, "job", run)


@pytest.mark.parametrize("job", JOBS)
def test_multi_batch_result_matches_single_batch(results, job):
    single_batch, multi_batch = results[job].result()
    assert single_batch.num_rows
    assert_same_table(multi_batch, single_batch)
