"""Readers and line numbering for plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatline.operators.keyed import join_aggregate
from heatline.scratch import materialize
from heatline.sources.tables import create_file_stream_reader

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33

# The key includes the modification time, so an overwritten file is treated as a new file.
FILE_KEY_COLUMNS = ["arrived_at", "file_name"]
_SPLIT_KEY_COLUMNS = [*FILE_KEY_COLUMNS, "split_start"]


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the UTF-8 text files under ``path``, one row per ``line``.

    Each row includes its ``file_name``, the file's modification time as ``arrived_at``, and the
    byte offset of its file split as ``split_start``.
    """
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def read_text_stream(
    spark: SparkSession, path: str, in_any_order: bool = False
) -> DataFrame:
    """Stream the text files arriving under ``path``, with the same columns as `read_text_files`."""
    return _with_file_metadata(
        create_file_stream_reader(spark, in_any_order).text(path)
    )


def assign_line_numbers(
    lines: DataFrame, n_prior_splits: int = 0
) -> tuple[DataFrame, int]:
    """Return the lines with ``seq`` and ``line_no`` columns, and the cumulative split count.

    ``seq`` is ordered by file modification time, file name and position within the file. Only the
    splits are ranked, and Spark already lists those on the driver; lines are never sorted.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    indexed_df = materialize(lines.withColumn("place", row_index), "text-lines")
    rank = (
        F.row_number().over(Window.orderBy(*_SPLIT_KEY_COLUMNS)).cast("bigint")
        + n_prior_splits
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("split_start")
    line_offset = F.sum("count").over(file_window) - F.col("count")
    splits_df = (
        indexed_df.groupBy(*_SPLIT_KEY_COLUMNS)
        .count()
        .withColumns({"split_no": rank, "before": line_offset})
    )
    splits_df = materialize(splits_df, "splits")
    seq_expr = f"shiftleft(split_no, {_ROW_BITS}) + place AS seq"
    numbered_df = join_aggregate(indexed_df, splits_df, _SPLIT_KEY_COLUMNS).selectExpr(
        seq_expr, *FILE_KEY_COLUMNS, "line", "before + place + 1 AS line_no"
    )
    return numbered_df, n_prior_splits + splits_df.count()


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_modification_time AS arrived_at",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
