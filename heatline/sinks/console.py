"""Console sinks for inspecting results during development."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def print_table(df: DataFrame, label: str | None = None, n_rows: int = 20) -> None:
    """Print the first ``n_rows`` rows, with an optional ``label`` to identify the output."""
    _with_label(df, label).show(n_rows, truncate=False)


def print_stream(
    stream: DataFrame, label: str | None = None, n_rows: int = 20
) -> DataStreamWriter:
    """Return a stream writer that prints the first ``n_rows`` new or updated rows per batch."""
    writer = (
        _with_label(stream, label).writeStream.format("console").outputMode("update")
    )
    return writer.options(numRows=n_rows, truncate=False)


def _with_label(df: DataFrame, label: str | None) -> DataFrame:
    return df if label is None else df.select(F.lit(label).alias("label"), "*")
