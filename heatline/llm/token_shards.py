"""Sharded token id storage that lets readers decompress only the requested documents.

A token store is a directory with three parts:

- ``shards/*.zst``: one zstandard frame per document, in ascending ``doc_id`` order, and a seek
  table with a checksum per frame; see `heatline.llm.seekable`. A frame holds little-endian unsigned
  integers of two bytes, or four if the vocabulary requires it.
- ``catalogue/index``: Parquet with the ``shard`` and ``frame`` of each ``doc_id``.
- ``catalogue/manifest``: Parquet with one row per shard, including its global token offset.

Each task attempt writes uniquely named shards, and only those of the attempt that Spark commits are
indexed. A lost executor therefore leaves at most orphan files. The catalogue is published last and
atomically, so a store without one is incomplete and can be rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatline.llm.arrays import Batches, split_batches_by_bytes
from heatline.llm.block_encoding import BlockEncoder
from heatline.llm.seekable import FrameReader, FrameWriter
from heatline.llm.text import document_id, sanitized_text
from heatline.llm.tokenizer_files import TokenizerFile
from heatline.sinks.locations import StoragePath
from heatline.sinks.tables import publishing, write_table

INDEX_SCHEMA = "doc_id long, shard string, frame int, n_tokens long, id_bytes int"
MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long, first_token long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_BLOCK_BYTES = 24 << 20
_BUFFER_BYTES = 4 << 20
_ROW_BATCH_SIZE = 4096


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Encode every row with a ``.json`` tokenizer into a new store, and return its manifest.

    ``path`` must be accessible to all executors and supported by PyArrow. ``eos_token_id`` is
    appended to each document, so a null or empty text encodes to that id alone. Every row is
    written, including duplicates. Null ids sort last, and rows with the same id are ordered by text
    hash. Empty input yields a store with no shards. Each text is one frame regardless of length,
    and other columns are ignored regardless of their names. If a complete store exists at ``path``,
    it is left unchanged and `FileExistsError` is raised.
    """
    spark = docs.sparkSession
    if not tokenizer_path.endswith(".json"):
        raise ValueError("A token store needs a .json tokenizer.")
    tokenizer = TokenizerFile.share(spark, tokenizer_path)
    shards_uri = (StoragePath(spark, path) / "shards").uri()
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Batches) -> Batches:
        blocks = split_batches_by_bytes(batches, _BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        encoder = BlockEncoder(tokenizer.open(), eos_token_id)
        index_rows = _write_shards(
            chain([first_block], blocks),
            encoder,
            shards_uri,
            shard_bytes,
            compression_level,
        )
        while batch := list(islice(index_rows, _ROW_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*batch)), index_schema)

    # The source partition id acts as a salt, spreading heavily duplicated rows across tasks.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
    texts = docs.select(
        document_id(),
        sanitized_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # The unpartitioned window is safe: one row per shard is no more than the file listing that
    # Spark holds on a single machine for any table.
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    with publishing(spark, f"{path}/catalogue") as catalogue:
        index = write_table(
            sorted_texts.mapInArrow(write_partition, INDEX_SCHEMA), f"{catalogue}/index"
        )
        shard_stats = index.groupBy("shard").agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        write_table(
            shard_stats.withColumn("first_token", first_token), f"{catalogue}/manifest"
        )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/catalogue/manifest")


def read_token_store(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a store, or only those whose ``doc_id`` is in ``wanted``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``,
    packed as little-endian unsigned 32-bit integers. A corrupt frame fails the read.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/catalogue/index")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/catalogue/manifest")
    if wanted is not None:
        index = index.join(wanted.select("doc_id"), "doc_id", "left_semi")
    shards_uri = (StoragePath(spark, path) / "shards").uri()
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENTS_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, n_bytes = [], 0
        for row in _read_frames(batches, shards_uri):
            rows.append(row)
            if (n_bytes := n_bytes + len(row[-1])) >= _BUFFER_BYTES or len(
                rows
            ) >= _ROW_BATCH_SIZE:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    # Derive the partition count from the shard count: the index is tiny compared with the data it
    # references, so its size does not reflect the workload.
    index_with_offsets = index.join(manifest.select("shard", "first_token"), "shard")
    partitioned = index_with_offsets.repartitionByRange(
        max(1, manifest.count()), "shard", "frame"
    )
    return partitioned.sortWithinPartitions("shard", "frame").mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


def _write_shards(
    blocks: Batches,
    encoder: BlockEncoder,
    shards_uri: str,
    shard_bytes: int,
    compression_level: int,
) -> Iterator[tuple]:
    """Write a task's documents to shards whose names sort in write order, and yield index rows."""
    fs, root = FileSystem.from_uri(shards_uri)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    writer, n_shards = None, 0
    for block in blocks:
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), encoder.encode(block["text"])
        ):
            if writer is None:
                shard = f"{partition_id:08}-{n_shards:05}-{attempt_id}.zst"
                n_shards = n_shards + 1
                stream = fs.open_output_stream(f"{root}/{shard}", None, _BUFFER_BYTES)
                writer = FrameWriter(stream, compression_level)
            id_bytes = encoder.dtype.itemsize
            yield doc_id, shard, writer.n_frames, len(ids) // id_bytes, id_bytes
            writer.append(ids)
            if writer.stream.tell() >= shard_bytes:
                writer.close()
                writer = None
    if writer is not None:
        writer.close()


def _read_frames(batches: Batches, shards_uri: str) -> Iterator[tuple]:
    """Yield the documents referenced by the index rows, opening each shard once."""
    fs, root = FileSystem.from_uri(shards_uri)
    index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_rows in groupby(index_rows, lambda row: row["shard"]):
        with fs.open_input_file(f"{root}/{shard}") as file:
            reader = FrameReader(file)
            for row in shard_rows:
                ids = np.frombuffer(reader.read(row["frame"]), f"<u{row['id_bytes']}")
                offset_in_shard = (
                    int(reader.content_starts[row["frame"]]) // ids.itemsize
                )
                start = row["first_token"] + offset_in_shard
                yield row["doc_id"], start, len(ids), ids.astype("<u4").tobytes()
