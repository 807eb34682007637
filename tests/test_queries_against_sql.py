"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest

from heatline.operators.blocks import HOT_KEY_ROWS_CONF
from heatline.plans import (
    alerts,
    custom,
    delivery,
    fleet,
    ingest,
    learning,
    transforms,
    watermarks,
    windows,
    words,
)
from tests.comparing import assert_same_table, run_sql, run_cases_concurrently

SQL_BY_QUERY = {
    words.word_count: words.FILE_WORD_TOTALS_SQL,
    words.word_count_stream: words.WORD_TOTALS_SQL,
    words.rolling_word_count: words.ROLLING_WORD_TOTALS_SQL,
    words.rolling_word_count_stream: words.ROLLING_WORD_TOTALS_SQL,
    words.word_window_count_stream: words.WORDS_PER_MINUTE_SQL,
    words.document_top_words: words.TOP_WORDS_SQL,
    ingest.sensor_file_ingest: ingest.LINE_OUTCOMES_SQL,
    ingest.quarantine_replay: ingest.REPAIR_OUTCOMES_SQL,
    ingest.reading_retention: ingest.RETAINED_TIERS_SQL,
    ingest.sensor_topic_ingest: ingest.MESSAGE_OUTCOMES_SQL,
    ingest.sensor_source_union: ingest.LABELLED_FEED_SQL,
    ingest.topic_resume_from_offsets: ingest.RESUMED_OFFSETS_SQL,
    ingest.sensor_file_strict_load: ingest.FILE_VALIDATION_SQL,
    ingest.sensor_folder_stream: ingest.LOADED_RANGES_SQL,
    ingest.custom_source_resume: ingest.VALID_READINGS_SQL,
    ingest.mixed_value_typing: ingest.TYPED_ITEMS_SQL,
    ingest.feed_quality_report: ingest.DAILY_OUTCOMES_SQL,
    transforms.sensor_transform_outputs: transforms.TRANSFORMED_LINES_SQL,
    transforms.sensor_prefix_filter: transforms.PREFIXED_READINGS_SQL,
    transforms.high_low_merge: transforms.MERGED_BRANCHES_SQL,
    transforms.high_low_split_stream: transforms.TAG_SELECTIONS_SQL,
    transforms.multi_tag_subscriptions: transforms.SUBSCRIBED_READINGS_SQL,
    transforms.parity_lane_filter: transforms.PARITY_LANES_SQL,
    transforms.rolling_min_reading: transforms.RUNNING_MIN_SQL,
    transforms.rolling_min_reading_stream: transforms.RUNNING_MIN_SQL,
    transforms.rolling_reduce_stream: transforms.RUNNING_RECORDS_SQL,
    transforms.threshold_crossing_stream: transforms.THRESHOLD_CROSSINGS_SQL,
    transforms.resent_reading_dedup_stream: transforms.DEDUPLICATED_READINGS_SQL,
    windows.tumbling_min_temperature: windows.TUMBLING_MINIMA_SQL,
    windows.sliding_min_temperature: windows.SLIDING_MINIMA_SQL,
    windows.count_tumbling_min: windows.GROUP_MINIMA_SQL,
    windows.count_sliding_sum: windows.SLIDING_SUMS_SQL,
    windows.sensor_window_outputs_stream: windows.LINE_WINDOWS_SQL,
    windows.probe_tumbling_reduce: windows.PROBE_TUMBLING_SQL,
    windows.probe_sliding_reduce_stream: windows.PROBE_SLIDING_SQL,
    windows.probe_session_stream: windows.PROBE_SESSIONS_SQL,
    windows.session_incremental_merge: windows.SENSOR_SESSIONS_SQL,
    windows.window_rollup_stream: windows.ROLLED_UP_MINIMA_SQL,
    watermarks.letter_window_count_stream: watermarks.LETTER_WINDOWS_SQL,
    watermarks.punctuated_window_sum_stream: watermarks.PUNCTUATED_WINDOWS_SQL,
    watermarks.ascending_window_sum_stream: watermarks.ASCENDING_WINDOWS_SQL,
    watermarks.bounded_window_sum_stream: watermarks.BOUNDED_WINDOWS_SQL,
    watermarks.late_rows_bounded: watermarks.LATE_FLAGS_SQL,
    watermarks.ascending_time_violations: watermarks.OUT_OF_ORDER_EVENTS_SQL,
    watermarks.watermark_policy_comparison: watermarks.POLICY_LOSSES_SQL,
    watermarks.late_window_corrections: watermarks.WINDOW_CORRECTIONS_SQL,
    watermarks.window_close_times: watermarks.WINDOW_CLOSINGS_SQL,
    watermarks.late_readings_per_sensor_stream: watermarks.LATE_READINGS_SQL,
    alerts.rising_alert_stream: alerts.RISING_MESSAGES_SQL,
    alerts.rising_alert_bounded_stream: alerts.TIMELY_STREAK_ALERTS_SQL,
    alerts.rising_streak_backfill: alerts.STREAK_ALERTS_SQL,
    alerts.rising_rule_backtest: alerts.ALERT_OUTCOMES_SQL,
    alerts.silence_alert_stream: alerts.TOPIC_SILENCES_SQL,
    alerts.silence_backfill: alerts.SILENCES_SQL,
    alerts.silence_reminders: alerts.DAILY_REMINDERS_SQL,
    alerts.alert_daily_summary: alerts.DAILY_ALERTS_SQL,
    custom.own_table_keyed_outputs: custom.USER_EVENT_MEASURES_SQL,
    custom.custom_reduce_stream: custom.LARGEST_JUMPS_SQL,
    custom.custom_timer_handler_stream: custom.PRESENCE_CHANGES_SQL,
    delivery.topic_relay_stream: delivery.RELAYED_RECORDS_SQL,
    delivery.last_value_store_stream: delivery.LAST_VALUES_SQL,
    delivery.document_index_load: delivery.INDEXED_DOCUMENTS_SQL,
    delivery.sensor_table_upsert: delivery.UPSERTED_TABLE_SQL,
    delivery.topic_fanout_stream: delivery.FAN_OUT_SQL,
    delivery.custom_sink_delivery: delivery.RECEIVED_TOTALS_SQL,
    delivery.latest_reading_per_sensor: delivery.LATEST_READINGS_SQL,
    delivery.upsert_change_log: delivery.FILE_CHANGES_SQL,
    delivery.store_reconciliation: delivery.RECONCILIATION_SQL,
    delivery.last_value_daily_snapshots: delivery.DAILY_SNAPSHOTS_SQL,
    fleet.high_temperature_episodes: fleet.HIGH_EPISODES_SQL,
    fleet.sensor_health_summary: fleet.SENSOR_HEALTH_SQL,
    fleet.hottest_sensors_hourly: fleet.HOTTEST_SENSORS_SQL,
    fleet.temperature_trend_fit: fleet.SPELL_TRENDS_SQL,
    fleet.heat_exposure_hourly: fleet.HEAT_EXPOSURE_SQL,
    fleet.resampled_temperature: fleet.MINUTE_GRID_SQL,
    fleet.sensor_clock_offsets: fleet.CLOCK_OFFSETS_SQL,
    learning.temperature_anomaly_scores: learning.ANOMALY_SCORES_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, any_dir, odd_dir):
    def run_query(session, query):
        if any_dir == odd_dir:
            session.conf.set(HOT_KEY_ROWS_CONF, "1")
        return query(session, any_dir).toArrow()

    yield from run_cases_concurrently(request, spark, "query", run_query)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, any_dir, query):
    assert_same_table(results[query].result(), run_sql(any_dir, SQL_BY_QUERY[query]))
