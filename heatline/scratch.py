"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heatline.session import preferred_settings, is_local_mode
from heatline.sinks.locations import StoragePath, ManagedDirectory
from heatline.sinks.tables import write_table

_scoped_temp_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``. Only a local session may lack that."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="heatline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/heatline/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to a scratch table."""
    return write_table(rows, _new_table_dir(rows.sparkSession, label), partition_by)


def materialize_bucketed(
    rows: DataFrame, label: str, join_keys: Iterable[str]
) -> DataFrame:
    """Materialize with one bucket per shuffle partition, so joins on ``join_keys`` avoid a shuffle.

    Spark only writes bucketed tables through the catalog, so the table is registered temporarily
    and its catalog entry is dropped once the DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"heatline_scratch_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )
    writer.saveAsTable(table_name, "parquet", path=_new_table_dir(spark, label))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _new_table_dir(spark: SparkSession, label: str) -> str:
    table_dir = new_scratch_dir(spark, label)
    if (temp_dirs := _scoped_temp_dirs.get()) is not None:
        temp_dirs.append(ManagedDirectory(StoragePath(spark, table_dir)))
    return table_dir


def materialize_with_count(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count_if(condition).alias("n")), label
    )
    return materialized, observation.get.get("n", 0)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the tables materialized within this context on exit.

    Streaming jobs wrap each micro-batch in this to prevent unbounded growth of scratch storage.
    """
    temp_dirs: list[ManagedDirectory] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def scratch_step() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Enter `short_lived_scratch` and yield a `materialize` function whose tables outlive it."""
    outer_context = copy_context()
    with short_lived_scratch():
        yield partial(outer_context.run, materialize)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete a step's shuffle files as soon as its result is materialized."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return preferred_settings(spark, {config_key: "true"})
