"""Text output formats for readings and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatline.functions.clock import utc_text

# Wire formats that downstream consumers parse.
RECORD_FORMAT = "SensorReading(%s,%s,%s)"
RISING_ALERT_FORMAT = "currentTime: %s, Sensor id: %s, continue increase time: %s."
SILENCE_ALERT_FORMAT = "No data from sensor %s for %s ms."

_MAX_TRUSTED_TEXT_LENGTH = 16


def temperature_text(temperature: Column) -> Column:
    """Format as the shortest decimal that round-trips: ``39.0``, ``-4.25``, ``5.0E-4``, ``1.25E7``.

    A cast is enough for typical values. Before Java 19 it emits extra digits for some very large
    or small values (2e23 as ``1.9999999999999998E23``), so long results in scientific notation
    are reformatted with 15, 16 and 17 significant digits.
    """
    cast_text = temperature.cast("string")
    candidates = F.array(
        *[F.format_string(f"%.{places}E", temperature) for places in (14, 15, 16)]
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.cast("double") == temperature), 0
    )
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    needs_reformat = (
        F.length(cast_text) > _MAX_TRUSTED_TEXT_LENGTH
    ) & cast_text.contains("E")
    return F.coalesce(F.when(needs_reformat, normalized), cast_text)


def record_text(sensor_id: Column, time: Column, temperature: Column) -> Column:
    """A reading as one text record, such as ``SensorReading(sensor_3,1709078661,28.1)``."""
    return F.format_string(
        RECORD_FORMAT, sensor_id, time, temperature_text(temperature)
    )


def build_document_fields(
    sensor_id: Column, time: Column, temperature: Column
) -> list[Column]:
    """Build the string fields of a reading's search document: ``id``, ``ts`` and ``temp``."""
    return [
        sensor_id.alias("id"),
        time.cast("string").alias("ts"),
        temperature_text(temperature).alias("temp"),
    ]


def format_rising_alert(
    sensor_id: Column, alert_ms: Column, interval_ms: int
) -> Column:
    """Format the message for a rising-temperature alert."""
    return F.format_string(
        RISING_ALERT_FORMAT, utc_text(alert_ms), sensor_id, F.lit(interval_ms)
    )


def format_silence_alert(sensor_id: Column, interval_ms: int) -> Column:
    """Format the message for a sensor inactivity alert."""
    return F.format_string(SILENCE_ALERT_FORMAT, sensor_id, F.lit(interval_ms))
