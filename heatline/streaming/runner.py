"""Utilities for running a job's streaming queries concurrently."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heatline.session import CACHE_SETTINGS, preferred_settings, is_local_mode
from heatline.sinks.locations import StoragePath

# Defaults for both local and cluster mode. Values set on the session take precedence.
STREAM_SETTINGS = {
    **CACHE_SETTINGS,
    # Store state on executor disks instead of the heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Hadoop's default rename spawns several processes per checkpoint file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 1
_CANCEL_POLL_SECONDS = 0.02

# A query copies the session config on startup, so query starts are serialized across threads.
_start_lock = threading.Lock()

_log = logging.getLogger(__name__)


def run_streams(
    spark: SparkSession,
    checkpoint: str,
    every: str | None,
    *,
    emits_without_input: bool = False,
    **writers: DataStreamWriter,
) -> None:
    """Run ``writers`` concurrently, each with the checkpoint location ``<checkpoint>/<name>``.

    If ``every`` is set, the queries trigger at that interval until stopped. Otherwise they process
    the available input and terminate. If one fails, the others are stopped and its error is raised.

    Spark can run no-data micro-batches to act on a watermark or timer. They are only worth the
    overhead for jobs that set ``emits_without_input``; others evict state in the next data batch.
    """
    settings = _get_stream_settings(spark, checkpoint)
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        emits_without_input
    ).lower()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = {}
    try:
        with _start_lock, preferred_settings(spark, settings):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{checkpoint}/{name}"
                )
                queries[name] = checkpointed_writer.trigger(**trigger).start()
        _await_all(queries)
    finally:
        for query in queries.values():
            if query.isActive:
                query.stop()


def run_rate_limited_stream(
    writer: DataStreamWriter, checkpoint: str, max_batches: int | None
) -> None:
    """Run a query over a rate-limited source until the source is exhausted.

    If ``max_batches`` is set, the query is cancelled as soon as that many batches have been
    committed, even if another batch is in progress.
    """
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        if max_batches is None:
            query.processAllAvailable()
            return
        with ThreadPoolExecutor(1) as pool:
            drain_future = pool.submit(query.processAllAvailable)
            while len(query.recentProgress) < max_batches and not drain_future.done():
                wait([drain_future], _CANCEL_POLL_SECONDS)
            query.stop()
            drain_future.result()
    finally:
        query.stop()


def _get_stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = dict(STREAM_SETTINGS)
    if StoragePath(spark, checkpoint).uri().startswith("file:"):
        settings |= LOCAL_DISK_SETTINGS
    if is_local_mode(spark):
        # Every batch opens one state store per shuffle partition, and Spark defaults to 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _await_all(queries: Mapping[str, StreamingQuery]) -> None:
    """Block until all queries terminate or one fails, logging batch progress while waiting."""
    active_queries = dict(queries)
    last_logged_ids = dict.fromkeys(queries, -1)
    while active_queries:
        for name, query in list(active_queries.items()):
            if query.awaitTermination(_POLL_SECONDS):
                del active_queries[name]
            last_logged_ids[name] = _log_batches(
                name, query, after=last_logged_ids[name]
            )


def _log_batches(name: str, query: StreamingQuery, after: int) -> int:
    """Log non-empty batches with an ID greater than ``after`` and return the last logged ID.

    Spark does not expose the rows dropped by the watermark, so their count is logged as a warning.
    The count is taken after each task's partial aggregation.
    """
    for progress in query.recentProgress:
        if progress.batchId > after and progress.numInputRows:
            after = progress.batchId
            n_rows = progress.numInputRows
            duration_ms = progress.batchDuration
            _log.info(
                "%s: batch %d read %d rows in %d ms", name, after, n_rows, duration_ms
            )
            if n_late := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                _log.warning(
                    "%s: batch %d dropped %d late rows or groups", name, after, n_late
                )
    return after
