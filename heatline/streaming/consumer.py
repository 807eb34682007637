"""Consume a topic, processing each message exactly once regardless of delivery order.

Spark reads each Kafka offset once. A directory of fetched messages may contain duplicates or
out-of-order messages, so its consumed offsets are tracked in a table. A message above its
partition's highest consumed offset is new. Only the others are looked up, by offset range.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from heatline.session import cached, run_concurrently
from heatline.sinks.tables import BatchLog
from heatline.sources.tables import MESSAGES_SCHEMA
from heatline.sources.topic import (
    MESSAGE_KEY_COLUMNS,
    decode_messages,
    deduplicate_messages,
    is_kafka,
    read_topic_stream,
)
from heatline.streaming.outputs import BatchHandler


class TopicConsumer:
    """Decodes messages not seen in earlier batches and quarantines the invalid ones.

    While a batch is being processed, ``clock_ms`` is the append time of its latest message.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        checkpoint: str,
        in_any_order: bool = True,
    ):
        self.messages = read_topic_stream(spark, source, in_any_order)
        self.has_broker = is_kafka(source)
        self.taken = BatchLog(
            spark, f"{checkpoint}/taken", "msg_partition long, msg_offset long"
        )
        self.quarantine = BatchLog(
            spark, f"{output}/quarantine", f"{MESSAGES_SCHEMA}, outcome string"
        )
        self.clock_ms: int | None = None

    def writer(self, emit: BatchHandler, keep_copies: bool = False) -> DataStreamWriter:
        """Return a stream writer that passes each batch's new valid messages to ``emit``.

        Set ``keep_copies`` to avoid a shuffle if the output tolerates duplicates within a batch.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Cache Kafka batches so they are fetched only once. Files are cheap to reread.
            with cached(batch) if self.has_broker else nullcontext():
                self._take(batch, batch_id, emit, keep_copies or self.has_broker)

        return self.messages.writeStream.foreachBatch(process_batch)

    def _take(
        self, batch: DataFrame, batch_id: int, emit: BatchHandler, keep_copies: bool
    ) -> None:
        offset_ranges = (
            batch.groupBy("msg_partition")
            .agg(
                F.min("msg_offset").alias("lowest"),
                F.max("msg_offset").alias("highest"),
                F.max(F.unix_millis("appended_at")).alias("clock_ms"),
            )
            .collect()
        )
        self.clock_ms = max((row.clock_ms for row in offset_ranges), default=None)
        max_offsets = dict(self.taken.marks(before=batch_id).get("highest_offsets", []))
        unseen = self._unseen(batch, batch_id, offset_ranges, max_offsets)
        for partition, _, end_offset, _ in offset_ranges:
            max_offsets[partition] = max(
                end_offset, max_offsets.get(partition, end_offset)
            )
        metadata = {"highest_offsets": list(max_offsets.items())}

        with cached(
            decode_messages(unseen if keep_copies else deduplicate_messages(unseen))
        ) as decoded:
            valid = decoded.where("outcome = 'ok'").drop("payload", "outcome")
            invalid = decoded.where("outcome != 'ok'").select(
                *self.quarantine.schema.names
            )
            rejected = deduplicate_messages(invalid) if keep_copies else invalid
            run_concurrently(
                batch.sparkSession,
                lambda: emit(valid, batch_id),
                lambda: self.quarantine.append(rejected, batch_id),
                lambda: self.has_broker
                or self.taken.append(decoded, batch_id, metadata),
            )

    def _unseen(
        self,
        batch: DataFrame,
        batch_id: int,
        offset_ranges: list[Row],
        max_offsets: dict[int, int],
    ) -> DataFrame:
        overlapping_ranges = [
            (partition, start_offset, min(end_offset, max_offsets[partition]))
            for partition, start_offset, end_offset, _ in offset_ranges
            if partition in max_offsets and start_offset <= max_offsets[partition]
        ]
        if not overlapping_ranges:
            return batch
        partitions, start_offsets, end_offsets = map(list, zip(*overlapping_ranges))
        end_offset_map = F.map_from_arrays(
            F.lit(partitions).cast("array<long>"), F.lit(end_offsets)
        )
        needs_lookup = (
            F.col("msg_offset") <= end_offset_map[F.col("msg_partition")]
        ).eqNullSafe(True)
        consumed_offsets = self.taken.read_with_batch().where(
            (F.col("batch") < batch_id)
            & F.col("msg_partition").isin(partitions)
            & F.col("msg_offset").between(min(start_offsets), max(end_offsets))
            & needs_lookup
        )
        out_of_order = batch.where(needs_lookup).join(
            consumed_offsets, MESSAGE_KEY_COLUMNS, "left_anti"
        )
        return batch.where(~needs_lookup).unionByName(out_of_order)
