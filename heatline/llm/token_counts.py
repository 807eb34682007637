"""Exact token counts, with large documents distributed across tasks as overlapping chunks.

Near its edges, a chunk tokenizes differently from the full text. Adjacent chunks are therefore
spliced inside their overlap at a *stable boundary*: a position that no vocabulary token can span,
so text on one side cannot affect the tokens on the other. Both chunks must also agree on the tokens
immediately before and after it. If an overlap has no such boundary, the document is re-chunked with
larger overlaps, in the worst case until it is a single chunk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm.arrays import Batches, split_batches_by_bytes
from heatline.llm.text import document_id, sanitized_text
from heatline.llm.tokenizer_files import (
    JsonEncoder,
    SentencePieceEncoder,
    TokenizerFile,
)
from heatline.operators.routing import union_all
from heatline.scratch import materialize_with_count

_OVERLAP_GROWTH_FACTOR = 8
_BLOCK_BYTES = 1 << 20

_BOUNDARY_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("at", "left_id", "right_id", "n_before")]
)
_ENCODED_CHUNK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("row", "start", "n_tokens")]
    + [(name, pa.list_(_BOUNDARY_ARROW_TYPE)) for name in ("head", "tail")]
)
_BOUNDARIES_TYPE = (
    "array<struct<at: long, left_id: long, right_id: long, n_before: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = 32_768, overlap: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for every row.

    Counts match tokenizing the full text without adding special tokens. Texts of up to
    ``chunk_size`` characters are counted map-side. Longer texts are split into chunks of that size
    that share ``overlap`` characters, and only those chunks are shuffled.

    A null text is treated as empty and has no tokens. Rows are counted independently, so null ids,
    duplicate ids and duplicate rows are preserved. Empty input yields empty output. Other columns
    are ignored regardless of their names.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunk_size and overlap must be positive.")
    tokenizer = TokenizerFile.share(docs.sparkSession, tokenizer_path)
    texts = docs.select(document_id(), sanitized_text().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_large = (F.col("n_bytes") > chunk_size) & (F.length("text") > chunk_size)
    results = [_count_unchunked(texts.where(~is_large), tokenizer)]

    with_row_ids = texts.where(is_large).withColumn(
        "row", F.monotonically_increasing_id()
    )
    large_texts, n_pending = materialize_with_count(
        with_row_ids, "huge-texts", F.lit(True)
    )
    pending = large_texts
    while n_pending:
        chunks = _encode_chunks(
            _split_into_chunks(pending, max(chunk_size, 2 * overlap), overlap),
            tokenizer,
        )
        needs_retry = F.col("n_tokens").isNull()
        totals, n_pending = materialize_with_count(
            _merge_chunk_counts(chunks), "token-counts", needs_retry
        )
        results.append(
            large_texts.drop("text").join(totals.where(~needs_retry), "row").drop("row")
        )
        pending = large_texts.join(totals.where(needs_retry), "row", "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
    return union_all(*results)


def _count_unchunked(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        encoder = tokenizer.open()
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            counts = pa.array(encoder.counts(block["text"].to_pylist()), pa.int64())
            yield block.drop_columns("text").append_column("n_tokens", counts)

    token_counts = texts.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return token_counts.withColumn("n_chunks", F.lit(1).cast("long"))


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks, with ``head`` and ``tail`` overlap lengths in characters."""

    def iter_chunks(row: int, text: str) -> Iterator[dict]:
        starts = range(0, max(1, len(text) - overlap), stride)
        for start in starts:
            chunk = text[start : start + stride + overlap]
            overlaps = {
                "head": overlap * (start > 0),
                "tail": overlap * (start < starts[-1]),
            }
            yield {"row": row, "start": start, "text": chunk} | overlaps

    def chunk_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                yield pa.RecordBatch.from_pylist(
                    list(iter_chunks(row.as_py(), text.as_py()))
                )

    schema = "row long, start long, text string, head long, tail long"
    return (
        texts.select("row", "text")
        .mapInArrow(chunk_partition, schema)
        .repartition("row", "start")
    )


def _encode_chunks(chunks: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        encoder = tokenizer.open()
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            rows = [_encode_chunk(encoder, **chunk) for chunk in block.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_CHUNK_SCHEMA)

    schema = f"row long, start long, n_tokens long, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}"
    return chunks.mapInArrow(encode_partition, schema)


def _encode_chunk(
    encoder: SentencePieceEncoder | JsonEncoder,
    row: int,
    start: int,
    text: str,
    head: int,
    tail: int,
) -> dict:
    """Return a chunk's token count and each overlap's stable boundaries (None at document ends)."""
    ids, offsets = encoder.with_offsets(text)

    def find_boundaries(low: int, high: int) -> list[tuple] | None:
        if low == high:
            return None
        first, last = (
            bisect_left(offsets, offset, key=lambda span: span[0])
            for offset in (low + 1, high)
        )
        boundaries = []
        for i in range(max(first, 1), last):
            (left_start, left_end), (right_start, _) = offsets[i - 1], offsets[i]
            if left_start < left_end <= right_start and encoder.never_joins(
                text[left_end - 1], text[left_end]
            ):
                boundaries.append((start + left_end, ids[i - 1], ids[i], i))
        return boundaries

    overlaps = {
        "head": find_boundaries(0, head),
        "tail": find_boundaries(len(text) - tail, len(text)),
    }
    return {"row": row, "start": start, "n_tokens": len(ids)} | overlaps


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` per text, or null if two adjacent chunks share no stable boundary."""

    def boundary_keys(boundaries_col: str):
        return F.transform(
            boundaries_col, lambda boundary: boundary.dropFields("n_before")
        )

    def tokens_before_splice(boundaries_col: str):
        return F.get(
            F.filter(boundaries_col, lambda b: b["at"] == F.col("seam")), 0
        ).n_before

    chunk_window = Window.partitionBy("row").orderBy("start")
    paired = chunks.withColumn("next_head", F.lead("head").over(chunk_window))
    common_boundaries = F.array_intersect(
        boundary_keys("tail"), boundary_keys("next_head")
    )
    # Subtract the next chunk's tokens before the splice point so the partial counts can be summed.
    partial_count = F.when(F.col("tail").isNull(), F.col("n_tokens")).otherwise(
        tokens_before_splice("tail") - tokens_before_splice("next_head")
    )
    partial_counts = paired.withColumn(
        "seam", F.get(common_boundaries, 0)["at"]
    ).select("row", partial_count.alias("share"))
    return partial_counts.groupBy("row").agg(
        F.expr("IF(count(share) = count(*), sum(share), NULL) AS n_tokens"),
        F.count("*").alias("n_chunks"),
    )
