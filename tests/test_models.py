"""Tests for the ML models, evaluated on held-out readings."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from heatline.jobs.learning import forecast_temperatures, score_anomalies
from heatline.models.clusters import cluster_sensors
from heatline.models.faults import detect_faults, mute_fault_alerts
from heatline.models.forecast import build_forecast_examples
from heatline.models.overheat import build_overheat_examples, with_overheat_label
from heatline.operators import rising
from heatline.plans import learning
from heatline.plans import shared_sql as sql
from heatline.sources.tables import load_device_readings, table_path
from tests.brute_force import (
    to_dataframe,
    make_readings,
    group_by_sensor,
    compute_streak_alerts,
    load_valid_readings,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.odd_feeds import START, generate_random_walk_readings


def compute_roc_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / n_negative


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    scored_pdf = learning.next_temperature_forecast(spark, sample_dir).toPandas()
    errors = scored_pdf[["predicted", "previous_temperature"]].sub(
        scored_pdf.temperature, axis=0
    )
    rmse = (errors**2).mean() ** 0.5
    assert len(scored_pdf) > 1_000 and np.isfinite(scored_pdf.predicted).all()
    assert rmse.predicted <= 0.95 * rmse.previous_temperature


def test_untrained_forecast_falls_back_to_last_value(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "sensor_readings")
    scored_df = forecast_temperatures(spark, source, str(tmp_path), date(1960, 1, 1))
    expected = run_sql(
        odd_dir,
        f"""WITH {sql.READINGS}
        SELECT seq, sensor_id, temperature, lag(temperature) OVER by_time AS previous_temperature,
            previous_temperature AS predicted
        FROM readings WINDOW {sql.BY_TIME} QUALIFY ts_ms - lag(ts_ms) OVER by_time <= 120000""",
    )
    assert_same_table(scored_df.toArrow(), expected)


def test_features_do_not_leak_future_data(spark):
    readings = make_readings(
        generate_random_walk_readings(200, seed=6, steps=[1_000], ids="s")
    )
    altered_readings = [
        r._replace(temperature=-r.seq) if r.seq >= 100 else r for r in readings
    ]
    input_dfs = [to_dataframe(spark, rows) for rows in (readings, altered_readings)]
    forecast_dfs = [
        build_forecast_examples(df, 120_000).where("seq <= 100") for df in input_dfs
    ]
    overheat_dfs = [
        build_overheat_examples(df, 99, 120_000).where("seq < 100") for df in input_dfs
    ]
    for original_df, altered_df in (forecast_dfs, overheat_dfs):
        assert collect_sorted_rows(original_df, "seq", "inputs") == collect_sorted_rows(
            altered_df, "seq", "inputs"
        )


def test_overheat_model_beats_base_rate_and_matches_temperature_baseline(
    spark, sample_dir
):
    scored_df = learning.overheat_prediction(spark, sample_dir)
    pdf = scored_df.join(
        load_device_readings(spark, sample_dir).drop("sensor_id"), "seq"
    ).toPandas()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability - pdf.went_high) ** 2).mean() < pdf.went_high.var(ddof=0)
    baseline_auc = compute_roc_auc(pdf.temperature, pdf.went_high)
    assert compute_roc_auc(pdf.probability, pdf.went_high) >= baseline_auc - 0.03


def test_overheat_labels_cover_exact_prediction_horizon(spark, odd_dir):
    expected = {
        r.seq: any(
            h.temperature > 30 and 0 < h.ts_ms - r.ts_ms <= 120_000 for h in history
        )
        for history in group_by_sensor(load_valid_readings(odd_dir)).values()
        for r in history
    }
    readings_df = load_device_readings(spark, odd_dir)
    labelled_df = with_overheat_label(readings_df, readings_df, 30, 120_000)
    assert dict(collect_sorted_rows(labelled_df, "seq", "went_high")) == expected


def test_anomaly_scores_use_exact_medians(spark, odd_dir, all_keys_hot, tmp_path):
    start_date = START.date() + timedelta(2)
    scores_df = score_anomalies(
        spark, table_path(odd_dir, "sensor_readings"), str(tmp_path), start_date
    )
    reference_sql = learning.ANOMALY_SCORES_SQL.replace(
        str(learning.SCORING_START_DATE), str(start_date)
    )
    assert not scores_df.where("score IS NOT NULL").isEmpty()
    assert_same_table(scores_df.toArrow(), run_sql(odd_dir, reference_sql))


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_clusters_have_converged(request, spark, folder):
    sensors_pdf = learning.sensor_profile_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = sensors_pdf[["mean_temperature", "spread"]]
    centroids = sensors_pdf.groupby("cluster_no")[
        ["centre_mean", "centre_spread"]
    ].first()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.centre_mean.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        features.groupby(sensors_pdf.cluster_no).mean(), centroids, atol=1e-3
    )
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1) + 1) == list(sensors_pdf.cluster_no)


def test_identical_sensors_share_a_cluster(spark):
    readings_df = to_dataframe(
        spark, make_readings([("a", 0, 5.0), ("b", 0, 5.0), ("c", 0, 1.0)])
    )
    clusters_df = cluster_sensors(readings_df, 5)
    assert collect_sorted_rows(clusters_df, "sensor_id", "cluster_no") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_extreme_temperatures_do_not_corrupt_clusters_or_fault_scores(spark):
    rows = [("absurd", 0, 1e300), ("absurd", 1, -1e300), ("a", 0, 5.0), ("b", 0, 1.0)]
    readings_df = to_dataframe(spark, make_readings(rows))
    clusters_df = cluster_sensors(readings_df, 5)
    assert collect_sorted_rows(clusters_df, "sensor_id", "cluster_no") == [
        ("a", 2),
        ("absurd", None),
        ("b", 1),
    ]
    assert np.isfinite(
        collect_sorted_rows(detect_faults(readings_df), "fault_score")
    ).all()


def test_injected_faults_are_detected_and_classified(spark):
    rng = random.Random(7)
    signals = {f"healthy {i}": lambda step: rng.gauss(20, 0.2) for i in range(60)} | {
        "sticking": lambda step: 20.0,
        "spiking": lambda step: rng.gauss(20, 0.2) + 100 * (step % 20 == 10),
        "drifting": lambda step: rng.gauss(20, 0.2) + step / 10,
        "noisy": lambda step: rng.gauss(20, 1.5),
    }
    rows = [
        (name, i * 1_000, signal(i))
        for i in range(200)
        for name, signal in signals.items()
    ]
    faulty_df = detect_faults(to_dataframe(spark, make_readings(rows))).where(
        "is_faulty"
    )
    assert dict(collect_sorted_rows(faulty_df, "sensor_id", "fault")) == {
        fault: fault for fault in ("sticking", "spiking", "drifting", "noisy")
    }


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_retains_all_alerts_and_mutes_only_faulty_sensors(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    faults = dict(
        collect_sorted_rows(
            learning.sensor_fault_discovery(spark, data_dir), "sensor_id", "fault"
        )
    )
    alerts_df = learning.muted_rising_alerts(spark, data_dir)
    assert collect_sorted_rows(alerts_df, "sensor_id", "rise_ms", "fault") == [
        (sensor_id, rise_ms, faults[sensor_id])
        for sensor_id, rise_ms in compute_streak_alerts(
            load_valid_readings(data_dir), 120_000
        )
    ]
    for alert in alerts_df.collect():
        temperature_delta = alert.alert_temperature - alert.rise_temperature
        if alert.fault is None or temperature_delta == 0 or temperature_delta > 2:
            assert alert.is_muted == (
                alert.fault is not None and temperature_delta == 0
            )


def test_real_temperature_rise_is_never_muted(spark):
    rng = random.Random(7)

    def simulate_heating(step):
        return rng.gauss(25, 0.1) if step < 400 else 25 + (step - 400) / 20

    signals = {
        f"healthy {i}": (1_000, lambda step: rng.gauss(20, 0.2)) for i in range(60)
    }
    signals |= {
        "heating": (1_000, simulate_heating),
        "spiking, then heating": (
            1_000,
            lambda i: simulate_heating(i) + 100 * (i < 380 and i % 20 == 10),
        ),
        "heating all along": (1_000, lambda step: 31 + step / 50),
        "slow drift": (100_000, lambda step: step / 50),
        "stuck": (1_000, lambda step: 20.0),
    }
    rows = [
        (name, i * step_ms, signal(i))
        for i in range(1_000)
        for name, (step_ms, signal) in signals.items()
    ]
    readings_df = to_dataframe(spark, make_readings(rows))
    alerts_df = rising.find_streak_alerts(rising.with_turn(readings_df), 120_000)
    result_df = mute_fault_alerts(alerts_df, detect_faults(readings_df)).where(
        "sensor_id NOT LIKE 'healthy%'"
    )
    assert collect_sorted_rows(result_df, "sensor_id", "fault", "is_muted") == [
        ("heating", None, False),
        ("heating all along", "drifting", False),
        ("slow drift", "drifting", True),
        ("spiking, then heating", "spiking", False),
        ("stuck", "sticking", True),
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.next_temperature_forecast,
        learning.overheat_prediction,
        learning.sensor_profile_clusters,
        learning.sensor_fault_discovery,
        learning.muted_rising_alerts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
