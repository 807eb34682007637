"""Parsers for delimited line formats, shared by batch and streaming jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.sources.tables import is_finite

INTEGER_PATTERN = r"[+-]?[0-9]++"
EPOCH_MS_PATTERN = r"[0-9]{1,13}"
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


@dataclass(frozen=True)
class LineFormat:
    """An unquoted format with key, timestamp and optional temperature. Extra fields are ignored."""

    delimiter: str
    key_column: str
    time_column: str
    time_pattern: str
    has_temperature: bool

    @property
    def columns(self) -> list[str]:
        """The names of the parsed fields."""
        return [self.key_column, self.time_column] + [
            "temperature"
        ] * self.has_temperature


# Line formats of the input feeds.
SENSOR_LINE = LineFormat(",", "sensor_id", "ts", INTEGER_PATTERN, has_temperature=True)
SENSOR_MESSAGE = LineFormat(
    ",", "sensor_id", "ts_ms", INTEGER_PATTERN, has_temperature=True
)
PROBE_LINE = LineFormat(
    "_", "probe_id", "ts_ms", EPOCH_MS_PATTERN, has_temperature=True
)
KEY_LINE = LineFormat(
    "-", "event_key", "ts_ms", EPOCH_MS_PATTERN, has_temperature=False
)
LETTER_LINE = LineFormat(
    "_", "event_key", "ts_ms", EPOCH_MS_PATTERN, has_temperature=False
)


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse ``line`` into typed columns and add the parse status as ``outcome``.

    The outcome is the first match among ``blank``, ``too_few_fields``, ``bad_time``,
    ``bad_temperature`` and ``ok``. The parsed columns are only valid when it is ``ok``.
    """
    n_fields = len(line_format.columns)
    split_df = lines.withColumn(
        "_fields", F.split("line", re.escape(line_format.delimiter), 4)
    )
    fields = {
        line_format.key_column: F.get("_fields", 0),
        line_format.time_column: _parse_field(1, line_format.time_pattern, "bigint"),
    }
    outcome = (
        F.when(F.col("line") == "", "blank")
        .when(F.size("_fields") < n_fields, "too_few_fields")
        .when(F.isnull(line_format.time_column), "bad_time")
    )
    if line_format.has_temperature:
        fields["temperature"] = _parse_field(2, DECIMAL_PATTERN, "double")
        outcome = outcome.when(is_finite(F.col("temperature")), "ok").otherwise(
            "bad_temperature"
        )
    else:
        outcome = outcome.otherwise("ok")
    # The generator blocks predicate pushdown, so each line is parsed once, not once per filter.
    parsed_columns = F.inline(
        F.array(F.struct(outcome.alias("outcome"), *line_format.columns))
    )
    return split_df.withColumns(fields).select(*lines.columns, parsed_columns)


def parse_valid_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the valid lines, replacing the raw text with the parsed columns."""
    return (
        parse_lines(lines, line_format).where("outcome = 'ok'").drop("line", "outcome")
    )


def get_invalid_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the raw lines that fail to parse, with the reason in ``outcome``."""
    return (
        parse_lines(lines, line_format)
        .where("outcome != 'ok'")
        .drop(*line_format.columns)
    )


def parse_or_fail(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Like `parse_valid_lines`, but fail the job on any non-empty malformed line."""
    is_valid = F.expr(
        "CASE outcome WHEN 'ok' THEN true WHEN 'blank' THEN false "
        "ELSE raise_error(concat('Malformed line (', outcome, '): ', line)) END"
    )
    return parse_lines(lines, line_format).where(is_valid).drop("line", "outcome")


def semicolons_to_commas(line: Column) -> Column:
    """Convert the semicolon delimiters some gateways use to commas, unless the line has a comma."""
    return F.when(line.contains(","), line).otherwise(F.translate(line, ";", ","))


def trim_time(line: Column) -> Column:
    """Trim leading and trailing spaces from the timestamp (second) field."""
    return F.regexp_replace(line, r"\A([^,]*+,) *+([^,]*[^, ])? *+(?=,|\z)", "$1$2")


def drop_celsius_sign(line: Column) -> Column:
    """Strip the Celsius unit suffix from the temperature (third) field."""
    return F.regexp_replace(line, r"\A([^,]*+,[^,]*+,[^,]*)°C(?=,|\z)", "$1")


def _parse_field(index: int, pattern: str, data_type: str) -> Column:
    text = F.get("_fields", index)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
