"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of sequences, from the hashes of a left and a right part."""
    return mix64(left * GOLDEN_GAMMA + right)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where pieces of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the stretches of ``values`` between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` and ``bounds`` of a binary or string column without nulls; see `pack`."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def split_batches_by_bytes(batches: Batches, text_bytes: int) -> Batches:
    """Cut batches so that each holds about ``text_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        _, bounds = unpack_binary(batch["text"])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(bounds, bounds[start] + text_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts of a column, encoded, one at a time."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word between ASCII white space, with A to Z in lower case."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_words_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The `word_hashes` of one or more texts, end to end, and the bounds of each text in them."""
    per_text = [hash_words(text) for text in iter_utf8_texts(texts)]
    return np.concatenate(per_text), lengths_to_offsets(
        [len(hashes) for hashes in per_text]
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours in an array that is not empty."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )
