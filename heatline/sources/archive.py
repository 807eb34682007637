"""A Python streaming data source that also serves as a template for custom sources.

Spark's file source only assigns whole files to a micro-batch. This source replays a static archive
of readings in evenly sized micro-batches, regardless of file size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from heatline.session import register_module_by_value

register_module_by_value(__name__)

_FEWEST_BYTES_PER_TASK = 1 << 20
_MOST_BYTES_PER_TASK = 64 << 20
_HIDDEN_PATH_PATTERN = re.compile(r"/[._]")


class ArchiveDataSource(DataSource):
    """A data source that streams readings from an immutable Parquet file or directory.

    Options: ``path`` (archive URI), ``batches`` (number of micro-batches), ``positions`` (URI of an
    offset directory to keep with the checkpoint) and ``cores`` (target parallelism per batch).
    """

    @classmethod
    def name(cls) -> str:
        return "reading_archive"

    def schema(self) -> str:
        return "seq bigint, sensor_id string, ts_ms bigint, temperature double"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ArchiveReader(self.options, schema.names)


@dataclass
class FileSplit(InputPartition):
    """The byte range ``[start, end)`` of a ``size``-byte file, mapped proportionally to rows."""

    path: str
    start: int
    end: int
    size: int


class ArchiveReader(DataSourceStreamReader):
    """A reader using cumulative byte offsets over files sorted by path, so planning opens none.

    Spark does not pass the last offset to a restarted reader, and offsets must never decrease. The
    reader therefore persists each planned batch's end offset as the name of an empty marker file.
    """

    def __init__(self, options: Mapping[str, str], columns: list[str]):
        self.columns = columns
        self.files, self.root = FileSystem.from_uri(options["path"])
        self.notes, self.notes_root = FileSystem.from_uri(options["positions"])
        self.n_batches = int(options["batches"])
        self.n_cores = int(options["cores"])
        self._sizes: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {"byte": 0}

    def latestOffset(self) -> dict:
        markers = self.notes.get_file_info(
            FileSelector(self.notes_root, allow_not_found=True)
        )
        last_offset = max((int(marker.base_name) for marker in markers), default=0)
        total_bytes = sum(self._file_sizes().values())
        return {
            "byte": min(total_bytes, last_offset + total_bytes // self.n_batches + 1)
        }

    def partitions(self, start: dict, end: dict) -> list[FileSplit]:
        self.notes.create_dir(self.notes_root)
        self.notes.open_output_stream(f"{self.notes_root}/{end['byte']}").close()
        bytes_per_core = (end["byte"] - start["byte"]) // self.n_cores + 1
        split_size = max(
            _FEWEST_BYTES_PER_TASK, min(bytes_per_core, _MOST_BYTES_PER_TASK)
        )
        splits, file_offset = [], 0
        for path, size in self._file_sizes().items():
            start_byte = max(start["byte"] - file_offset, 0)
            end_byte = min(end["byte"] - file_offset, size)
            for offset in range(start_byte, end_byte, split_size):
                splits.append(
                    FileSplit(path, offset, min(offset + split_size, end_byte), size)
                )
            file_offset += size
        return splits

    def read(self, partition: FileSplit | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with pq.ParquetFile(partition.path, filesystem=self.files) as file:
            n_rows = file.metadata.num_rows
            start_row = n_rows * partition.start // partition.size
            end_row = n_rows * partition.end // partition.size
            for row_group in range(file.num_row_groups):
                n_group_rows = file.metadata.row_group(row_group).num_rows
                if max(start_row, 0) < min(end_row, n_group_rows):
                    table = file.read_row_group(
                        row_group, self.columns, use_threads=False
                    )
                    yield from table[max(start_row, 0) : end_row].to_batches()
                start_row, end_row = start_row - n_group_rows, end_row - n_group_rows

    def _file_sizes(self) -> dict[str, int]:
        if self._sizes is None:
            file_infos = [self.files.get_file_info(self.root)]
            if not file_infos[0].is_file:
                file_infos = self.files.get_file_info(
                    FileSelector(self.root, recursive=True)
                )
            self._sizes = {
                file.path: file.size
                for file in sorted(file_infos, key=lambda file: file.path)
                if file.is_file
                and not _HIDDEN_PATH_PATTERN.search(file.path.removeprefix(self.root))
            }
        return self._sizes
