"""Parse typed values from JSON text. Each parser returns null if the text does not match its type.

Values are matched with regular expressions based on the JSON grammar because Spark's JSON readers
are too permissive: they ignore trailing text and do not distinguish ``7.0`` from ``7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"[ \t\r\n]*+"
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_PAIR = (
    rf"\[{_WHITESPACE}({_STRING}){_WHITESPACE},{_WHITESPACE}({_INTEGER}){_WHITESPACE}\]"
)


def parse_json_integer(json_col: Column) -> Column:
    """Parse a 64-bit integer written without a fraction or exponent."""
    return _part(json_col, f"({_INTEGER})").try_cast("bigint")


def parse_json_number(json_col: Column) -> Column:
    """Parse any JSON number as the nearest double."""
    return _part(json_col, f"({_NUMBER})").cast("double")


def parse_json_string(json_col: Column) -> Column:
    """Parse a JSON string and decode its escape sequences."""
    return _decode_string(_part(json_col, f"({_STRING})"))


def parse_json_pair(json_col: Column) -> tuple[Column, Column]:
    """Parse a two-element ``[string, integer]`` array into a pair of columns."""
    return _decode_string(_part(json_col, _PAIR, 1)), _part(
        json_col, _PAIR, 2
    ).try_cast("bigint")


def _part(json_col: Column, pattern: str, group: int = 1) -> Column:
    anchored_pattern = F.lit(rf"\A{_WHITESPACE}{pattern}{_WHITESPACE}\z")
    return F.get(F.regexp_extract_all(json_col, anchored_pattern, group), 0)


def _decode_string(quoted: Column) -> Column:
    return F.get(
        F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), 0
    )
