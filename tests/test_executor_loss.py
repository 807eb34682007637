"""Multi-step queries can recover their intermediate results after executor loss."""

import pytest

from heatline.plans import alerts, fleet, learning, watermarks
from tests.comparing import assert_same_table


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        alerts.shared_outage_groups,
        fleet.sensor_health_summary,
        learning.temperature_anomaly_scores,
        watermarks.window_close_times,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result.toArrow(), expected)
