"""Wrappers that preprocess each micro-batch before passing it to a job's batch handler."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.scratch import materialize, short_lived_scratch
from heatline.session import cached
from heatline.sinks.tables import BatchLog
from heatline.sources.lines import LineFormat, parse_lines
from heatline.streaming.outputs import BatchHandler

MAX_ROWS_PER_BATCH_SETTING = "spark.heatline.maxRowsPerBatch"
MAX_ROWS_PER_BATCH_DEFAULT = 1_000_000_000


def with_line_parsing(
    handler: BatchHandler,
    line_format: LineFormat,
    output: str,
    keep_blank: bool = True,
    parse: Callable[[DataFrame, LineFormat], DataFrame] = parse_lines,
) -> BatchHandler:
    """Pass a batch's valid lines to ``handler`` and write the rest to ``<output>/quarantine``.

    The quarantine is written first, which caches the parsed lines. Concurrent actions on a cold
    cache may each read and parse them on a different executor.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), cached(parse(lines, line_format)) as parsed:
            rejected = parsed.where("outcome != 'ok'").drop(*line_format.columns)
            if not keep_blank:
                rejected = rejected.where("outcome != 'blank'")
            quarantine = BatchLog(
                lines.sparkSession, f"{output}/quarantine", rejected.schema
            )
            quarantine.append(rejected, batch_id)
            handler(parsed.where("outcome = 'ok'").drop("line", "outcome"), batch_id)

    return process_batch


def with_seq_ordering(
    handler: BatchHandler, output: str, checkpoint: str
) -> BatchHandler:
    """Pass ``handler`` batches of bounded size whose rows follow all earlier batches in ``seq``.

    Rows that arrive after a higher ``seq`` has been processed go to ``<output>/out_of_order``.
    Spark can only limit a batch by files, which are unordered, so a backlog is split by ``seq``
    here instead. The boundaries are saved before the first slice runs, and a restart resumes from
    the first incomplete slice. ``handler`` receives consecutive batch IDs.
    """

    @short_lived_scratch()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        plan_log, commit_log, out_of_order_log = (
            BatchLog(batch.sparkSession, path, batch.schema)
            for path in (
                f"{checkpoint}/cuts",
                f"{checkpoint}/slices",
                f"{output}/out_of_order",
            )
        )
        prev_plan = plan_log.marks(before=batch_id)
        if not plan_log.has(batch_id):
            plan_log.note(batch_id, _plan_batch_slices(batch, prev_plan))
        plan = plan_log.marks(before=batch_id + 1)
        prev_last_seq = prev_plan.get("last_seq")
        if plan["has_strays"]:
            out_of_order_log.append(
                batch.where(F.col("seq") <= prev_last_seq), batch_id
            )
            batch = batch.where(F.col("seq") > prev_last_seq)
        first_slice_id = prev_plan.get("n_slices", 0)
        if not plan["cuts"]:
            handler(batch, first_slice_id)
            return
        slice_index = F.size(
            F.filter(F.lit(plan["cuts"]), lambda boundary: boundary < F.col("seq"))
        )
        sliced = materialize(
            batch.withColumn("slice", first_slice_id + slice_index),
            "backlog",
            ["slice"],
        )
        for slice_id in range(first_slice_id, plan["n_slices"]):
            if not commit_log.has(slice_id):
                with short_lived_scratch():
                    handler(
                        sliced.where(F.col("slice") == slice_id).drop("slice"), slice_id
                    )
                commit_log.note(slice_id, {})

    return process_batch


def _plan_batch_slices(batch: DataFrame, prev_plan: dict) -> dict:
    prev_last_seq = F.lit(prev_plan.get("last_seq"))
    n_rows, last_seq, n_out_of_order = batch.agg(
        F.count("*"),
        F.greatest(F.max("seq"), prev_last_seq),
        F.count_if(F.col("seq") <= prev_last_seq),
    ).first()
    max_rows = int(
        batch.sparkSession.conf.get(
            MAX_ROWS_PER_BATCH_SETTING, str(MAX_ROWS_PER_BATCH_DEFAULT)
        )
    )
    n_slices = math.ceil(n_rows / max_rows)
    boundaries = []
    if n_slices > 1:
        probabilities = [i / n_slices for i in range(1, n_slices)]
        boundaries = batch.agg(
            F.percentile_approx("seq", probabilities, 100 * n_slices)
        ).first()[0]
    return {
        "last_seq": last_seq,
        "has_strays": n_out_of_order > 0,
        "cuts": boundaries,
        "n_slices": prev_plan.get("n_slices", 0) + len(boundaries) + 1,
    }
