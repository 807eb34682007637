"""Test harness for feeding a streaming job one input file at a time."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from datetime import timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.odd_feeds import START, write_rows


def delete_last_commits(checkpoint: Path) -> None:
    """Delete each query's last commit to simulate a crash between a batch's write and commit."""
    for commits_dir in checkpoint.glob("*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for entry in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            entry.unlink(missing_ok=True)


class StreamingJobHarness:
    """Manages a streaming job's source, output and checkpoint paths. Each `run` restarts it."""

    def __init__(self, spark: SparkSession, base_dir: Path, job: Callable, **options):
        self.spark = spark
        self.job = job
        self.options = options
        self.source = base_dir / "in"
        self.output = base_dir / "out"
        self.checkpoint = base_dir / "state"
        self.source.mkdir(parents=True)
        self._files, self._seqs = count(), count()

    def readings(self, rows: list[tuple]) -> StreamingJobHarness:
        """Write (seq, sensor_id, ts_ms, temperature) rows to the source."""
        return self._deliver("seq sensor_id ts_ms temperature", rows)

    def arrivals(self, *arrivals: tuple[str, float]) -> StreamingJobHarness:
        """Write one reading to the source per (sensor ID, arrival time in seconds) pair."""
        rows = [
            (next(self._seqs), START + timedelta(seconds=secs), sensor, 0, 1.0)
            for sensor, secs in arrivals
        ]
        return self._deliver("seq arrived_at sensor_id ts_ms temperature", rows)

    def lines(self, *lines: str, at_second: float = 0) -> StreamingJobHarness:
        """Write raw lines to the source, continuing from the last sequence number."""
        arrived_at = START + timedelta(seconds=at_second)
        rows = [(next(self._seqs), arrived_at, "gate.txt", line) for line in lines]
        return self._deliver("seq arrived_at file_name line", rows)

    def messages(
        self, *messages: tuple[int, float, bytes | None]
    ) -> StreamingJobHarness:
        """Write (offset, append time in seconds, payload) messages for a single topic partition."""
        rows = [
            (0, offset, START + timedelta(seconds=secs), payload)
            for offset, secs, payload in messages
        ]
        return self._deliver("msg_partition msg_offset appended_at payload", rows)

    def aged(self, days: int) -> StreamingJobHarness:
        """Set the latest input file's modification time to ``days`` days ago."""
        latest_file = max(self.source.iterdir(), key=lambda file: int(file.stem))
        mtime = time.time() - days * 86_400
        os.utime(latest_file, (mtime, mtime))
        return self

    def text(self, text: str) -> StreamingJobHarness:
        """Write a text file to the source."""
        (self.source / f"{next(self._files)}.txt").write_bytes(text.encode())
        return self

    def run(self, **options) -> DataFrame:
        """Run the job on all available input and return its result."""
        paths = str(self.source), str(self.output), str(self.checkpoint)
        return self.job(self.spark, *paths, **self.options | options)

    def lose_last_commit(self) -> StreamingJobHarness:
        """Make the next `run` replay the last batch; see `delete_last_commits`."""
        delete_last_commits(self.checkpoint)
        return self

    def table(self, name: str) -> DataFrame:
        """Read one of the job's output tables as plain Parquet, as a downstream job would."""
        return self.spark.read.parquet(str(self.output / name))

    def _deliver(self, columns: str, rows: list[tuple]) -> StreamingJobHarness:
        write_rows(self.source / "_draft", columns, rows)
        (self.source / "_draft").rename(self.source / f"{next(self._files)}.parquet")
        return self
