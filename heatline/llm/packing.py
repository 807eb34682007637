"""Utilities for shuffling large numbers of small records by packing them into binary columns.

Shuffling one row per text block and bucket is far cheaper than shuffling one row per record.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatline.llm.arrays import Batches, lengths_to_offsets, pack_binary, unpack_binary

Records = dict[str, np.ndarray]

# Target word counts for each block a task packs and for each shuffle bucket.
_BLOCK_WORDS = 1 << 18
_WORDS_PER_BUCKET = 1 << 20
# Bytes of packed records that a task buffers before merging and emitting them.
_MERGED_BYTES = 16 << 20
# Shuffle budget per pass: bytes per corpus word, and a minimum for small corpora.
_PASS_BYTES_PER_WORD = 4
_LEAST_PASS_BYTES = 16 << 20


def choose_bucket_count(
    df: DataFrame, n_items: int, items_per_bucket: int = _WORDS_PER_BUCKET
) -> int:
    """Return a bucket count for ``n_items`` that is at least the session's default parallelism."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, n_items // items_per_bucket
    )


def choose_pass_count(n_bytes: int, n_words: int) -> int:
    """Return the number of passes needed to shuffle ``n_bytes`` for a corpus of ``n_words``."""
    return max(
        1, math.ceil(n_bytes / max(_LEAST_PASS_BYTES, _PASS_BYTES_PER_WORD * n_words))
    )


def split_batches_by_words(batches: Batches) -> Batches:
    """Split batches into blocks of similar total ``n_words`` whose row indexes fit in 16 bits."""
    for batch in batches:
        sizes = np.maximum(batch["n_words"].to_numpy(), _BLOCK_WORDS >> 15)
        yield from (
            batch[block_slice] for block_slice in slice_by_size(sizes, _BLOCK_WORDS)
        )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterable[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_group_offsets(lengths_to_offsets(sizes)[:-1] // limit)
        )
    )


def packed_schema(names: Iterable[str], key: str = "bucket") -> str:
    """Return the DDL schema for packed rows: a long key and one binary column per name."""
    return ", ".join([f"{key} long", *(f"{name} binary" for name in names)])


def pack_by_bucket(
    records: Records, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack records into one row per ``bucket``, using the upper 32 bits of their 64-bit hashes."""
    buckets = (hashes.view(np.uint64) >> 32) * n_buckets >> 32
    buckets = buckets.astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = find_group_offsets(buckets[order])
    packed = {
        name: pack_binary(values[order], offsets) for name, values in records.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def merged(batches: Batches) -> Batches:
    """Buffer and merge `pack_by_bucket` rows by bucket, since more buckets mean smaller rows."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MERGED_BYTES:
            yield _merge_bucket_rows(pa.Table.from_batches(buffered))
            buffered, n_bytes = [], 0
    if buffered:
        yield _merge_bucket_rows(pa.Table.from_batches(buffered))


def _merge_bucket_rows(table: pa.Table) -> pa.RecordBatch:
    buckets = table["bucket"].to_numpy()
    order = np.argsort(buckets, kind="stable")
    group_offsets = find_group_offsets(buckets[order])
    columns = {"bucket": buckets[order[group_offsets[:-1]]]}
    for name in table.drop_columns("bucket").column_names:
        values, value_offsets = unpack_binary(table[name].combine_chunks().take(order))
        columns[name] = pack_binary(values, value_offsets[group_offsets])
    return pa.record_batch(columns)


def unpack_records(
    rows: pa.Table | pa.RecordBatch, dtypes: Mapping[str, type]
) -> Records:
    """Read the columns in ``dtypes`` as NumPy arrays, unpacking any packed binary columns."""

    def column_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_primitive(column.type):
            return column.to_numpy(zero_copy_only=False)
        return unpack_binary(column, dtype)[0]

    return {name: column_to_numpy(rows[name], dtype) for name, dtype in dtypes.items()}


def taken(records: Records, selection: np.ndarray) -> Records:
    """Select records by an index array or a boolean mask."""
    indexes = np.flatnonzero(selection) if selection.dtype == bool else selection
    return {name: values.take(indexes, axis=0) for name, values in records.items()}


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive rows equal in all columns. Accepts zero rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert group offsets to one group id per item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def aggregate_over_groups(
    agg_func: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each group with ``agg_func`` and repeat the result for every item in the group."""
    return np.repeat(agg_func.reduceat(values, offsets[:-1]), np.diff(offsets))


def find_duplicate_indexes(values: np.ndarray) -> np.ndarray:
    """Return the indexes of all values that occur more than once, ordered by value."""
    order = np.argsort(values)
    sorted_values = values[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return order[np.flatnonzero(equals_previous[1:] | equals_previous[:-1])]


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two flat arrays: each value's range index, and the values."""
    offsets = lengths_to_offsets(ends - starts)
    range_ids = offsets_to_group_ids(offsets)
    return range_ids, np.arange(len(range_ids)) + (starts - offsets[:-1])[range_ids]
