"""Parse feeds of mixed-type JSON values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.json_values import (
    parse_json_integer,
    parse_json_number,
    parse_json_pair,
    parse_json_string,
)


def parse_typed_items(items: DataFrame) -> DataFrame:
    """Infer the ``kind`` of each ``item_json`` and parse its value into the matching typed column.

    The kinds are ``integer``, ``double``, ``string``, ``pair`` (a string and an integer) and
    ``other``, which covers nulls, malformed JSON and all remaining types.
    """
    item = F.col("item_json")
    pair_text, pair_integer = parse_json_pair(item)
    candidates = items.select(
        "seq",
        parse_json_integer(item).alias("whole"),
        parse_json_number(item).alias("number"),
        parse_json_string(item).alias("text"),
        pair_text.alias("pair_text"),
        pair_integer.alias("pair_integer"),
    )
    return candidates.selectExpr(
        "seq",
        """CASE WHEN whole IS NOT NULL THEN 'integer'
                WHEN number IS NOT NULL THEN 'double'
                WHEN text IS NOT NULL THEN 'string'
                WHEN pair_integer IS NOT NULL THEN 'pair'
                ELSE 'other' END AS kind""",
        "coalesce(whole, pair_integer) AS int_value",
        "IF(whole IS NULL, number, NULL) AS double_value",
        "IF(pair_integer IS NULL, text, pair_text) AS text_value",
    )


def select_integer_items(items: DataFrame) -> DataFrame:
    """Return ``seq`` and the parsed value ``x`` for each integer item."""
    return items.select("seq", parse_json_integer(F.col("item_json")).alias("x")).where(
        "x IS NOT NULL"
    )
