"""A micro-batch is read and computed once, regardless of the number of outputs."""

from heatline.jobs import alerts, windows
from heatline.sources.lines import SENSOR_LINE
from heatline.streaming.intake import with_line_parsing
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import START_MS
from tests.stages import capture_stages


def test_parsed_lines_are_materialized_before_batch_handler_runs(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    observed_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def process_batch(readings_df, batch_id):
        observed_counts.extend([rows_read.value, readings_df.count(), rows_read.value])

    lines_df = spark.range(100).selectExpr("IF(id < 90, 's,1,5', '') AS line")
    with_line_parsing(process_batch, SENSOR_LINE, str(tmp_path))(
        lines_df.mapInArrow(count_rows, lines_df.schema), 0
    )
    assert observed_counts == [100, 90, 100]


def test_window_job_shuffles_lines_once_without_copying(
    spark, all_keys_hot, settings, tmp_path
):
    settings({"spark.sql.files.minPartitionNum": 1})
    harness = StreamingJobHarness(spark, tmp_path, windows.window_sensor_lines)
    for second in range(30):
        harness.lines(
            *[f"s{n},{second},1" for n in range(90)],
            *["hot,0,1"] * 30,
            at_second=second,
        )
    stages = capture_stages(spark, harness.run)
    assert sum(stage.shuffled > 2_700 for stage in stages) == 1
    assert max(stage.written for stage in stages) == 3_600 // 2
    assert sum(stage.read for stage in stages) < 3 * 3_600


def test_window_job_handles_duplicates_and_batches_without_valid_readings(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, windows.window_sensor_lines, group_size=3
    )
    harness.lines("s,7,2", "s,7,2", ",1,9").run()
    # Synthetic test lines, intentionally malformed.
    harness.lines("", None, "s,8,NaN", at_second=1).run()
    assert collect_sorted_rows(harness.lines("s,3,5", at_second=4.999).run()) == [
        ("count_sliding", "s", 2, 4.0, None),
        ("count_tumbling", "s", 3, 2.0, None),
        ("sliding", "", START_MS - 3_000, 9.0, None),
        ("sliding", "", START_MS, 9.0, None),
        ("sliding", "s", START_MS - 3_000, 2.0, None),
        ("sliding", "s", START_MS, 2.0, None),
        ("sliding", "s", START_MS + 3_000, 5.0, None),
        ("tumbling", "", START_MS, 9.0, 1),
        ("tumbling", "s", START_MS, 2.0, 3),
    ]
    assert collect_sorted_rows(harness.table("quarantine"), "seq") == [(3,), (4,), (5,)]


def test_alert_job_reads_buffered_readings_once_without_copying(
    spark, all_keys_hot, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, alerts.alert_on_rising_streaks)
    harness.lines(*["s,0,1"] * 3_000).run()
    stages = capture_stages(
        spark, harness.lines(*[f"s,{second},2" for second in range(3_000)]).run
    )
    assert sum(stage.written for stage in stages) < 1_000
    # Expect three scans: the new lines' sequence numbers, their text, and the buffered readings.
    assert sum(stage.read for stage in stages) < 3 * 3_000 + 1_000
    assert collect_sorted_rows(harness.table("alerts"), "sensor_id", "rise_ts") == [
        ("s", 0)
    ]


def test_buffered_readings_are_not_marked_late_with_malformed_input(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, alerts.alert_on_rising_streaks)
    # Synthetic test lines, intentionally malformed.
    assert harness.lines("", None, "s,-1,5").run().isEmpty()
    assert harness.lines("s,100,1", "s,100,1", ",100,1").run().isEmpty()
    alerts_df = harness.lines("t,400,0", "s,101,0").run()
    assert collect_sorted_rows(alerts_df, "sensor_id", "alert_ts") == [
        ("", 220),
        ("s", 220),
    ]
    assert collect_sorted_rows(harness.table("late"), "seq") == [(7,)]
    assert collect_sorted_rows(harness.table("quarantine"), "seq") == [(0,), (1,), (2,)]
