"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return [status.getPath().getName() for status in statuses]

    def numbers(self, label: str) -> list[int]:
        """Return N for each ``label=N`` subdirectory, in ascending order."""
        prefix = f"{label}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes, or 0 if the path does not exist."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def rename(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def write_text(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedDirectory(StoragePath):
    """A directory created by the current run. This is the only kind of path a run can delete."""

    def __init__(self, location: StoragePath):
        if location.exists():
            raise FileExistsError(location.path)
        super().__init__(location.spark, location.path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._hadoop_path, True)
