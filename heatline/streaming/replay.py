"""Replay a stored feed through a streaming job, for backfills and recovery drills.

The stored rows are replayed unchanged and in order, split into a few deliveries. The job starts and
stops once per delivery, so every batch after the first resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from heatline.scratch import new_scratch_dir
from heatline.session import run_concurrently
from heatline.sinks.locations import StoragePath
from heatline.streaming.drills import DRILL_MESSAGE

NUM_DELIVERIES = 3
MIN_ROWS_PER_FILE = 40_000

_NUMERIC_CONVERSIONS = {
    "bigint": ("bigint", "bigint"),
    "timestamp": ("unix_micros", "timestamp_micros"),
}

# A streaming job with all arguments bound except spark, source, output and checkpoint.
Job = Callable[..., DataFrame]


def replay(
    feed: DataFrame,
    job: Job,
    *,
    n_deliveries: int = NUM_DELIVERIES,
    order: str = "seq",
    as_text: bool = False,
    closing: bool = False,
    drill: Job | None = None,
) -> DataFrame:
    """Run ``job`` over all rows of ``feed`` and return its final result.

    ``order`` is the bigint or timestamp column that defines arrival order. ``as_text`` writes the
    ``line`` column as text files instead of the rows as Parquet. ``closing`` signals end of input
    on the last run. ``drill`` is a version of the job with an injected failure; it runs on the
    middle delivery, after which ``job`` has to recover.
    """
    spark = feed.sparkSession
    scratch_dir = StoragePath(spark, new_scratch_dir(spark, "replay"))
    locations = {
        name: (scratch_dir / name).path for name in ("source", "output", "checkpoint")
    }
    deliveries = _stage_deliveries(
        feed, n_deliveries, order, as_text, scratch_dir / "staged"
    )
    (scratch_dir / "source").make_folder()
    for index, delivery in enumerate(deliveries):
        delivery.rename(scratch_dir / "source" / f"delivery-{index}")
        if drill and index == len(deliveries) // 2:
            _run_drill(partial(drill, spark, **locations))
        if delivery is not deliveries[-1]:
            job(spark, **locations)
    return job(spark, **locations, **({"end_of_input": True} if closing else {}))


def replay_topic(
    messages: DataFrame, job: Job, *, drill: Job | None = None
) -> DataFrame:
    """`replay` stored messages in broker append order."""
    return replay(messages, job, order="appended_at", drill=drill)


def replay_readings(
    readings: DataFrame, job: Job, *, closing: bool = False, drill: Job | None = None
) -> DataFrame:
    """`replay` the device feed for a job that orders by ``seq`` and does not need arrival times."""
    return replay(readings.drop("arrived_at"), job, closing=closing, drill=drill)


def _stage_deliveries(
    feed: DataFrame,
    n_deliveries: int,
    order: str,
    as_text: bool,
    staging_dir: StoragePath,
) -> list[StoragePath]:
    """Split the feed at quantiles of ``order`` into one directory per range, without a shuffle."""
    to_number, from_number = _NUMERIC_CONVERSIONS[dict(feed.dtypes)[order]]
    probabilities = ", ".join(str(i / n_deliveries) for i in range(n_deliveries))
    n_rows, quantiles = feed.selectExpr(
        "count(*)",
        f"percentile_approx({to_number}({order}), array({probabilities}), 100)",
    ).first()
    boundaries = sorted(set(quantiles[1:])) if n_rows else []
    predicates = [f"{order} <= {from_number}({boundary})" for boundary in boundaries]
    parallelism = feed.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(MIN_ROWS_PER_FILE, n_rows // (n_deliveries * parallelism))

    def write_delivery(index: int, prev_predicate: str, predicate: str) -> StoragePath:
        df = feed.where(f"NOT {prev_predicate} AND {predicate}")
        delivery = staging_dir / str(index)
        columns, file_format = ("line", "text") if as_text else ("*", "parquet")
        df.select(columns).write.save(
            delivery.path, file_format, maxRecordsPerFile=rows_per_file
        )
        return delivery

    ranges = enumerate(pairwise(["false", *predicates, "true"]))
    return run_concurrently(
        feed.sparkSession,
        *[partial(write_delivery, i, *bounds) for i, bounds in ranges],
    )


def _run_drill(failing_job: Callable[[], DataFrame]) -> None:
    try:
        failing_job()
    except StreamingQueryException as exc:
        if DRILL_MESSAGE not in str(exc):
            raise
