"""Splitting hot keys into blocks reduces data skew without changing results."""

import pytest
from pyspark.sql import functions as F

from heatline.operators.sequences import (
    Sequences,
    next_row_value,
    highest,
    last_non_null,
    lowest,
    running_count,
    total,
    next_non_null,
)
from heatline.operators.smoothing import smooth_temperatures
from tests import brute_force
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.odd_feeds import generate_random_walk_readings

N_ROWS = 6_000
TIME_EXPRS = {
    "spread": "pmod(xxhash64(id), 100000)",
    "stuck": "IF(id % 10 = 0, id, 77)",
    "clustered": "IF(id % 100 = 0, -1000000000000, id)",
    "signed zeros": "element_at(array(0.0D, -0.0D, -0.5D), int(id % 7 % 3) + 1)",
}
BEYOND_DOUBLE_PRECISION_EXPR = "4611686018427387904 + id % 5"


def make_skewed_df(spark, time_expr):
    """Build a DataFrame in which a third of the rows have key 0 and most values are null."""
    return spark.range(N_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key",
        f"{time_expr} AS time",
        "id AS seq",
        "IF(id % 211 < 2, pmod(xxhash64(id, 1), 50), NULL) AS value",
    )


@pytest.mark.parametrize("time", TIME_EXPRS.values(), ids=TIME_EXPRS)
@pytest.mark.parametrize("keys", [["key"], []])
def test_block_sizes_are_bounded(spark, keys, time):
    sequences = Sequences.of(make_skewed_df(spark, time), keys, ["time", "seq"])
    max_block_size = (
        sequences.blocked.groupBy(*sequences.block_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < N_ROWS / 20


def test_uniform_keys_use_plain_window(spark):
    df = spark.range(N_ROWS).selectExpr("id % 100 AS key", "id AS seq")
    assert not Sequences.of(df, ["key"], ["seq"]).has_hot_keys


@pytest.mark.parametrize(
    "time",
    [*TIME_EXPRS.values(), BEYOND_DOUBLE_PRECISION_EXPR],
    ids=[*TIME_EXPRS, "huge"],
)
def test_running_aggregates_match_plain_window(spark, time):
    df = make_skewed_df(spark, time)
    result = Sequences.of(df, ["key"], ["time", "seq"]).running(
        n=running_count(),
        added=total("value"),
        low=lowest("value"),
        high=highest("value", inclusive=False),
        last=last_non_null("value"),
        next=next_row_value("seq"),
        next_value=next_non_null("value"),
    )
    window = "PARTITION BY key ORDER BY time, seq"
    following_frame = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    expected_df = df.selectExpr(
        "*",
        f"count(*) OVER ({window}) AS n",
        f"coalesce(sum(value) OVER ({window}), 0) AS added",
        f"min(value) OVER ({window}) AS low",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high",
        f"last(value, true) OVER ({window}) AS last",
        f"lead(seq) OVER ({window}) AS next",
        f"first(value, true) OVER ({window} {following_frame}) AS next_value",
    )
    assert_same_table(result.rows.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("depth", [1, 250])
def test_lookback_spans_multiple_blocks(spark, depth):
    df = make_skewed_df(spark, TIME_EXPRS["stuck"])
    expr_template = f"sum(seq) OVER ({{window}} ROWS {depth} PRECEDING)"
    result = Sequences.of(df, ["key"], ["time", "seq"]).looking_back(
        depth, added=expr_template
    )
    expected_col = F.expr(
        expr_template.format(window="PARTITION BY key ORDER BY time, seq")
    )
    assert_same_table(
        result.rows.toArrow(), df.withColumn("added", expected_col).toArrow()
    )


@pytest.mark.parametrize("ids", ["aab", "abcdefgh"], ids=["hot", "even"])
@pytest.mark.parametrize("weight", [0.001, 0.2, 1.0])
def test_smoothing_preserves_state_across_blocks_and_arrow_batches(
    spark, settings, weight, ids
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    readings = brute_force.make_readings(
        generate_random_walk_readings(1_500, seed=3, ids=ids)
    )
    smoothed_df = smooth_temperatures(brute_force.to_dataframe(spark, readings), weight)
    expected = brute_force.smoothed(readings, weight)
    assert dict(collect_sorted_rows(smoothed_df, "seq", "smoothed")) == pytest.approx(
        expected, abs=1e-10
    )
