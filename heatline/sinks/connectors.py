"""Sinks that write to external systems through their Spark data sources."""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame

from heatline.sources.topic import is_kafka, build_kafka_options


@dataclass(frozen=True)
class Connector:
    """A data source on the classpath and its options. Delivery is at-least-once."""

    name: str
    options: dict[str, str] = field(repr=False)

    @classmethod
    def at(cls, target: str) -> Connector:
        """Parse ``kafka://host:port/topic``, or ``name?option=value&...`` for any other source."""
        if is_kafka(target):
            return cls("kafka", build_kafka_options(target, "topic"))
        name, _, query_string = target.partition("?")
        return cls(name, dict(parse_qsl(query_string)))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the data source, writing its partitions in parallel."""
        df.write.format(self.name).options(**self.options).mode("append").save()
