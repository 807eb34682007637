"""Tests for the time, text and JSON column expressions."""

import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from heatline.functions.clock import floor_to_interval, utc_date, utc_text
from heatline.functions.formats import temperature_text
from heatline.functions.text import words_of_line, words_of_text
from heatline.operators.mixed import parse_typed_items
from heatline.sources.literal import items_from_list
from tests.comparing import collect_sorted_rows


def apply_to_values(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values})).select(
        column_fn(F.col("value"))
    )
    return [result for (result,) in df.collect()]


def test_time_functions_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamps_ms = [-1, 0, 86_399_999]
    assert apply_to_values(
        spark, lambda ms: floor_to_interval(ms, 5_000), timestamps_ms
    ) == [-5_000, 0, 86_395_000]
    assert apply_to_values(spark, utc_date, timestamps_ms) == [
        date(1969, 12, 31),
        *[date(1970, 1, 1)] * 2,
    ]
    assert apply_to_values(spark, utc_text, [1_709_251_199_999]) == [
        "2024-02-29 23:59:59"
    ]


def test_words_within_a_line_split_only_on_ascii_space(spark):
    text = " a  b\tc d e\r\nf "
    assert apply_to_values(spark, words_of_line, [text, ""]) == [
        ["a", "b\tc", "d e\r\nf"],
        [],
    ]
    assert apply_to_values(spark, words_of_text, [text, None]) == [
        ["a", "b\tc", "d e", "f"],
        None,
    ]


def test_temperature_formatting(spark):
    texts = [
        "39.0",
        "-4.25",
        "-0.0",
        "0.001",
        "5.0E-4",
        "9999999.0",
        "1.0E7",
        "2.0E23",
        "1.0E23",
    ]
    assert (
        apply_to_values(spark, temperature_text, [float(text) for text in texts])
        == texts
    )


def test_temperature_text_uses_shortest_round_trip_digits(spark):
    rng = random.Random(0)
    values = [
        float(f"{rng.randrange(10 ** rng.randrange(1, 16))}e{rng.randrange(-40, 40)}")
        for _ in range(5_000)
    ]
    texts = apply_to_values(spark, temperature_text, values)
    assert [Decimal(text) for text in texts] == [
        Decimal(repr(value)) for value in values
    ]


def test_items_from_list_preserves_types(spark):
    typed_df = parse_typed_items(
        items_from_list(spark, [2**63 - 1, 0.5, "7", ("k", -1), 2**63, True])
    )
    assert collect_sorted_rows(typed_df) == [
        (0, "integer", 2**63 - 1, None, None),
        (1, "double", None, 0.5, None),
        (2, "string", None, None, "7"),
        (3, "pair", -1, None, "k"),
        (4, "double", None, 2.0**63, None),
        (5, "other", None, None, None),
    ]
