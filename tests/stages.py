"""Collect per-stage input, shuffle and output metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class Stage:
    """Record counts for a stage. For cached data, ``read`` counts each batch as one record."""

    read: int = 0
    fetched: int = 0
    shuffled: int = 0
    written: int = 0


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list[Stage]:
    """Run ``action`` and return its stage metrics, including those of its streams and threads."""
    stages = defaultdict(Stage)
    for event in _capture_spark_events(spark, action):
        if metrics := event.get("Task Metrics"):
            stage = stages[event["Stage ID"]]
            stage.read += metrics["Input Metrics"]["Records Read"]
            stage.fetched += metrics["Shuffle Read Metrics"]["Total Records Read"]
            stage.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stage.written += metrics["Output Metrics"]["Records Written"]
    return list(stages.values())


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as log_file:
            return [json.loads(line) for line in log_file]
