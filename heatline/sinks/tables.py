"""File-based tables with atomic, idempotent writes.

Data is never overwritten. Each batch is written to a hidden staging directory and then renamed to
its numbered path, so readers never see a partial batch and rewriting a number has no effect. Like
Spark's streaming checkpoints, this requires atomic renames and a single writer per table.

A directory that a table no longer needs is *retired*. The run that wrote it deletes it. Any other
run only adds a `RETIRED_FILE` marker, which tells the storage owner that it is safe to delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatline.sinks.locations import StoragePath, ManagedDirectory

# Batch ID reserved for the rows that a stream flushes at the end of its input.
FINAL_BATCH = 2**31 - 1

RETIRED_FILE = "_retired"

_MARKS_FILE = "_marks.json"
_CLOSED_FILE = "_closed"
_RETAINED_VERSIONS = 10


def write_table(
    df: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return _read_written_table(df, path)


def publish_table(
    df: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Like `write_table`, but atomic, so a failed job can be retried."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return _read_written_table(df, path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` on success. ``path`` must not exist."""
    target = StoragePath(spark, path)
    if target.exists():
        raise FileExistsError(path)
    parent, separator, _ = target.path.rpartition("/")
    staging_dir = ManagedDirectory(
        StoragePath(spark, f"{parent}{separator}_draft-{uuid.uuid4().hex}")
    )
    try:
        yield staging_dir.path
        staging_dir.rename(target)
    finally:
        staging_dir.remove()


def _read_written_table(df: DataFrame, path: str) -> DataFrame:
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


class _NumberedDirectoryTable:
    """A table stored as write-once directories named ``<label>=<number>``."""

    label: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self._written: dict[int, ManagedDirectory] = {}

    def has(self, number: int) -> bool:
        """Return whether directory ``number`` exists."""
        return self._folder(number).exists()

    def n_bytes(self, number: int) -> int:
        """Return the size in bytes of directory ``number``, or 0 if it does not exist."""
        return self._folder(number).n_bytes()

    def retire(self, number: int) -> None:
        """Delete an obsolete directory if this instance wrote it, or else mark it for deletion."""
        marker = self._folder(number) / RETIRED_FILE
        if number in self._written:
            self._written.pop(number).remove()
        elif self.has(number) and not marker.exists():
            marker.write_text("")

    def numbers(self) -> list[int]:
        """Return the existing directory numbers in ascending order."""
        return self.root.numbers(self.label)

    def next_number(self) -> int:
        """Return the highest directory number plus one, or 0 if there are none."""
        return max(self.numbers(), default=-1) + 1

    def marks(self, before: int | None = None) -> dict:
        """Return the metadata, such as a watermark, of the latest directory below ``before``."""
        number = self._last(before)
        if number is None:
            return {}
        metadata_file = self._folder(number) / _MARKS_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def _last(self, before: int | None) -> int | None:
        # Fast path: a running stream can find its previous batch without a directory listing.
        if before is not None and self.has(before - 1):
            return before - 1
        return max(
            (n for n in self.numbers() if before is None or n < before), default=None
        )

    def _folder(self, number: int) -> StoragePath:
        return self.root / f"{self.label}={number}"

    def _publish(
        self, df: DataFrame | None, number: int, metadata: dict | None
    ) -> None:
        """Commit directory ``number``, unless an earlier attempt already committed it.

        ``df`` is evaluated either way, because a stateful stream only commits its state when the
        micro-batch is consumed.
        """
        staging_dir = ManagedDirectory(self.root / f"_draft-{uuid.uuid4().hex}")
        if df is not None:
            df.select(*self.schema.names).write.format(self.file_format).save(
                staging_dir.path
            )
        if self.has(number):
            staging_dir.remove()
            return
        if metadata is not None:
            (staging_dir / _MARKS_FILE).write_text(json.dumps(metadata))
        target_dir = ManagedDirectory(self._folder(number))
        staging_dir.rename(target_dir)
        self._written[number] = target_dir

    def _load(self, numbers: Iterable[int]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        return reader.load([self._folder(number).path for number in numbers])


class BatchLog(_NumberedDirectoryTable):
    """An append-only table with one directory per batch."""

    label = "batch"

    def append(
        self, df: DataFrame, batch_id: int, metadata: dict | None = None
    ) -> None:
        """Append a batch, unless it has already been committed."""
        if (self.root / _CLOSED_FILE).exists() and not self.has(batch_id):
            raise RuntimeError(f"{self.root.path} was closed at the end of its input.")
        self._publish(df, batch_id, metadata)
        if batch_id == FINAL_BATCH:
            self.close()

    def note(self, batch_id: int, metadata: dict) -> None:
        """Commit a metadata-only batch without running a Spark job."""
        self._publish(None, batch_id, metadata)

    def close(self) -> None:
        """Close the log to further appends. Appending `FINAL_BATCH` also closes it."""
        marker = self.root / _CLOSED_FILE
        if not marker.exists():
            marker.write_text("")

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.read_with_batch().drop(self.label)

    def read_with_batch(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        if not self.root.exists():
            return self._load([]).withColumn(self.label, F.lit(0))
        return self._numbered_reader().load(self.root.path)

    def read_after(self, batch_id: int) -> DataFrame:
        """Like `read_with_batch`, but list and read only files of batches after ``batch_id``."""
        paths = [
            self._folder(number).path for number in self.numbers() if number > batch_id
        ]
        if not paths:
            return self._load([]).withColumn(self.label, F.lit(0))
        return self._numbered_reader().option("basePath", self.root.path).load(paths)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing the rest of the table."""
        return self._load(batch_ids)

    def _numbered_reader(self) -> DataFrameReader:
        schema = StructType(list(self.schema.fields)).add(self.label, "integer")
        return self.spark.read.schema(schema).format(self.file_format)


class SnapshotTable(_NumberedDirectoryTable):
    """A table stored as full snapshots. The highest ``version=N`` directory is the current one."""

    label = "version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        versions_kept: int = _RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema)
        self.versions_kept = versions_kept
        self._live: list[int] | None = None

    def write(self, df: DataFrame, version: int, metadata: dict | None = None) -> None:
        """Publish ``version`` unless it exists, and retire all but the latest ``versions_kept``."""
        self._publish(df, version, metadata)
        versions = sorted({*(self._live or self.numbers()), version})
        self._live = versions[-self.versions_kept :]
        for expired_version in versions[: -self.versions_kept]:
            self.retire(expired_version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding version ``before`` if given."""
        version = self._last(before)
        return self._load([] if version is None else [version])
