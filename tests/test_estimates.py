"""Approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from heatline.operators.quantiles import estimate_quantiles_low_cardinality
from heatline.operators.words import estimate_frequent_words, build_word_sketch
from heatline.plans import fleet, words
from heatline.plans import shared_sql as sql
from tests.comparing import run_sql


def exact(data_dir, query):
    """Run a two-column SQL query and return a dict mapping the first column to the second."""
    rows = (list(row.values()) for row in run_sql(data_dir, query).to_pylist())
    return {key: value for key, value in rows}


def assert_within_rank_error(result, sorted_values, quantiles, rank_error):
    assert sorted(row[0] for row in result) == sorted(sorted_values)
    for key, n, *estimates in result:
        values = sorted_values[key]
        assert n == len(values)
        for quantile, estimate in zip(quantiles, estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = rank_error * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_temperature_quantiles(spark, any_dir):
    values = exact(
        any_dir,
        f"""WITH {sql.READINGS}
        SELECT sensor_id, list(temperature ORDER BY temperature) FROM readings GROUP BY ALL""",
    )
    result = fleet.approx_temperature_quantiles(spark, any_dir).collect()
    assert_within_rank_error(result, values, [0.05, 0.5, 0.95], 0.01)


def test_quantiles_merge_across_partitions_with_different_distributions(spark):
    df = spark.range(60_000, numPartitions=80).selectExpr(
        "id % 2 AS key", "id * id AS value"
    )
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    result = estimate_quantiles_low_cardinality(
        df, df.key, df.value, quantiles, 0.001
    ).collect()
    values = {key: [i * i for i in range(key, 60_000, 2)] for key in (0, 1)}
    assert_within_rank_error(result, values, quantiles.values(), 0.001)


def test_delay_quantiles(spark, any_dir):
    values = exact(
        any_dir,
        f"""SELECT {sql.to_utc_date(sql.ARRIVAL_MS)}, list_sort(list({sql.ARRIVAL_MS} - ts_ms))
        FROM sensor_readings WHERE ts_ms IS NOT NULL GROUP BY ALL""",
    )
    result = fleet.approx_delay_quantiles(spark, any_dir).collect()
    assert_within_rank_error(result, values, [0.5, 0.95, 0.99], 0.001)


def test_active_sensors(spark, any_dir):
    hour, day = (
        sql.floor_to_interval(sql.ARRIVAL_MS, ms) for ms in (3_600_000, 86_400_000)
    )
    counts_by_period = exact(
        any_dir,
        f"""SELECT period, [count(*), count(DISTINCT sensor_id)]
        FROM (SELECT *, unnest(['hour' || {hour}, 'day' || {day}]) AS period FROM sensor_readings)
        WHERE sensor_id IS NOT NULL GROUP BY period""",
    )
    for row in fleet.approx_active_sensors(spark, any_dir).collect():
        n_rows, n_sensors = counts_by_period.pop(f"{row.grain}{row.start_ms}")
        assert row.n_rows == n_rows
        assert abs(row.n_sensors - n_sensors) <= max(2, 0.05 * n_sensors)
    assert not counts_by_period


def test_frequent_words(spark, any_dir):
    word_counts = exact(any_dir, words.WORD_TOTALS_SQL)
    error_bound = sum(word_counts.values()) / 1_000
    estimates = dict(words.approx_frequent_words_stream(spark, any_dir).collect())
    assert {word for word, n in word_counts.items() if n >= 2 * error_bound} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert (
            word_counts[word] >= error_bound
            and abs(estimate - word_counts[word]) <= error_bound
        )


def test_word_sketch_stays_within_error_bound_when_cardinality_exceeds_capacity(spark):
    word_expr = "IF(id % 1000 < 2, 'common', IF(id % 1111 = 5, 'rare', string(id)))"
    sketch = build_word_sketch(
        spark.range(10**6).selectExpr(f"{word_expr} AS line"), 0.002
    )
    estimates = dict(estimate_frequent_words(sketch, 0.002).collect())
    assert estimates.keys() == {"common"} and abs(estimates["common"] - 2_000) <= 250
