"""Sources built from small Python lists. The ``seq`` column preserves list order."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def readings_from_list(
    spark: SparkSession, readings: Iterable[tuple[str, int, float]]
) -> DataFrame:
    """Create a DataFrame of typed readings from ``(sensor_id, ts, temperature)`` tuples."""
    rows = [
        {"seq": seq, "sensor_id": sensor_id, "ts": ts, "temperature": temperature}
        for seq, (sensor_id, ts, temperature) in enumerate(readings)
    ]
    return _create_local_relation(
        spark, rows, "seq bigint, sensor_id string, ts bigint, temperature double"
    )


def items_from_list(spark: SparkSession, items: Iterable[object]) -> DataFrame:
    """Create a DataFrame of mixed-type values as JSON for `operators.mixed.parse_typed_items`."""
    rows = [
        {"seq": seq, "item_json": json.dumps(item)} for seq, item in enumerate(items)
    ]
    return _create_local_relation(spark, rows, "seq bigint, item_json string")


def _create_local_relation(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Embed the rows in the query plan as a literal, so reading them needs no Python worker."""
    literal = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal))
