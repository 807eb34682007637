"""Approximate quantiles and exact medians per key."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.operators.keyed import join_aggregate
from heatline.operators.routing import merger
from heatline.operators.sequences import Sequences, total

# Merging sketches from many tasks loosens their error bound, so accuracy is scaled by this factor.
_ACCURACY_MARGIN = 5


def estimate_quantiles(
    df: DataFrame,
    key: Column,
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return the count ``n`` and named quantiles per key, accurate to ``rank_error * n`` ranks."""
    accuracy = math.ceil(_ACCURACY_MARGIN / rank_error)
    estimates = F.percentile_approx(value, list(quantiles.values()), accuracy)
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
    return df.groupBy(key).agg(F.count("*").alias("n"), *quantile_cols)


def estimate_quantiles_low_cardinality(
    df: DataFrame,
    key: Column,
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Like `estimate_quantiles`, but avoids a single-task merge when every task sees every key.

    Several tasks merge each key's sketches. Each summarises its shard as evenly spaced quantiles,
    whose number depends on ``rank_error``, and the final quantiles are computed from those.
    """
    accuracy = math.ceil(_ACCURACY_MARGIN / rank_error)
    probabilities = F.from_json(
        F.lit(str([(i + 0.5) / accuracy for i in range(accuracy)])), "array<double>"
    )
    salted = df.select(key, value.alias("value"), merger())
    key_name = salted.columns[0]
    summaries = salted.groupBy(key_name, "merger").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", probabilities, accuracy).alias("values"),
    )
    running_window = Window.partitionBy(key_name).orderBy("value")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = summaries.select(
        key_name, "n", F.explode("values").alias("value")
    ).withColumns(
        {
            "passed": F.sum("n").over(running_window),
            "total": F.sum("n").over(unbounded_window),
        }
    )
    quantile_cols = [
        F.min(
            F.when(F.col("passed") >= probability * F.col("total"), F.col("value"))
        ).alias(name)
        for name, probability in quantiles.items()
    ]
    return points.groupBy(key_name).agg(
        F.expr(f"max(total) DIV {accuracy} AS n"), *quantile_cols
    )


def compute_exact_medians(
    histogram: DataFrame, key: str, order_cols: list[str]
) -> DataFrame:
    """Compute the exact ``median`` of the first of ``order_cols`` per key, weighted by ``n``.

    An even count gives the mean of the two middle values. This uses a cumulative count because
    Spark's built-in ``median`` holds all of a key's distinct values in one task.
    """
    value = order_cols[0]
    ranked = (
        Sequences.of(histogram, [key], order_cols).running(n_so_far=total("n")).rows
    )
    key_counts = histogram.groupBy(key).agg(F.sum("n").alias("n_all"))
    median_rows = join_aggregate(ranked, key_counts, [key]).where(
        "2 * n_so_far >= n_all AND 2 * (n_so_far - n) <= n_all"
    )
    return median_rows.groupBy(key).agg(
        F.expr(f"min({value}) / 2 + max({value}) / 2 AS median")
    )
