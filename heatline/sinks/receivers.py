"""Exactly-once delivery to user-defined sinks."""

from __future__ import annotations

import copy
import posixpath
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from heatline.session import register_module_by_value

register_module_by_value(__name__)


class Receiver(ABC):
    """Base class for custom streaming sinks with a two-phase commit.

    Each task opens its own copy of the receiver, writes one *part* and closes it. Uncommitted parts
    must not be visible to readers, because a task may fail or run twice. Once all tasks in a batch
    have succeeded, `commit` is called with the IDs of the parts to publish.
    """

    @abstractmethod
    def open(self, part_id: str) -> None:
        """Open a part for writing. ``part_id`` has the form ``<batch attempt ID>/<unique ID>``."""

    @abstractmethod
    def write(self, rows: pa.RecordBatch) -> None:
        """Write a record batch to the current part."""

    @abstractmethod
    def close(self) -> None:
        """Release the resources acquired by `open`. Called even if a write fails."""

    @abstractmethod
    def commit(self, batch_id: int, part_ids: list[str]) -> None:
        """Publish the parts atomically. Must be a no-op if the batch is already committed."""


def deliver(rows: DataFrame, batch_id: int, receiver: Receiver) -> None:
    """Write the partitions of a batch to ``receiver`` in parallel, then commit the batch."""
    attempt_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id = f"{attempt_id}/{uuid.uuid4().hex}"
        task_receiver = copy.copy(receiver)
        task_receiver.open(part_id)
        try:
            for batch in batches:
                task_receiver.write(batch)
        finally:
            task_receiver.close()
        yield pa.record_batch({"part_id": [part_id]})

    commit_messages = rows.mapInArrow(write_partition, "part_id string").collect()
    receiver.commit(batch_id, [message.part_id for message in commit_messages])


class ParquetReceiver(Receiver):
    """A receiver that writes each batch as Parquet to a ``batch=N`` directory under ``uri``."""

    def __init__(self, uri: str):
        self.files, self.root = FileSystem.from_uri(uri)
        self.part_id: str | None = None
        self.writer: pq.ParquetWriter | None = None

    def open(self, part_id: str) -> None:
        self.files.create_dir(posixpath.dirname(self._part(part_id)))
        self.part_id = part_id

    def write(self, rows: pa.RecordBatch) -> None:
        if self.writer is None:
            self.writer = pq.ParquetWriter(
                self._part(self.part_id), rows.schema, self.files
            )
        self.writer.write_batch(rows)

    def close(self) -> None:
        if self.writer is not None:
            self.writer.close()

    def commit(self, batch_id: int, part_ids: list[str]) -> None:
        """Delete parts left by failed or duplicate tasks, then rename the staging directory."""
        target = f"{self.root}/batch={batch_id}"
        if not part_ids or self.files.get_file_info(target).type != FileType.NotFound:
            return
        paths_to_commit = {self._part(part_id) for part_id in part_ids}
        staging_dir = posixpath.dirname(min(paths_to_commit))
        for part in self.files.get_file_info(FileSelector(staging_dir)):
            if part.path not in paths_to_commit:
                self.files.delete_file(part.path)
        self.files.move(staging_dir, target)

    def _part(self, part_id: str) -> str:
        return f"{self.root}/_parts/{part_id}.parquet"
