"""Log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Counts are quantised to levels on a logarithmic scale, and a key at level ``q`` is inserted as the
``q`` members (key, 1) to (key, q). A lookup probes these in order until the first miss. The level
is therefore never underestimated, and is overestimated by ``d`` with a probability of about
``0.01 ** d``. Most n-grams are rare and have level 1, so a key costs just over ten bits.

The filter is sharded by the high bits of the 64-bit keys. Each shard is sized for its own keys and
built by a separate task, and any set of shards can be probed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from heatline.llm.arrays import GOLDEN_GAMMA, mix64

BITS_PER_MEMBER = 10
N_HASHES = 5
QUANTIZATION_BASE = 1.25

# Minimum count per level (starting at level 1) and estimated count per level (starting at level 0).
_LEVEL_MIN_COUNTS = np.unique(np.ceil(QUANTIZATION_BASE ** np.arange(190))).astype(
    np.int64
)
COUNT_BY_LEVEL = np.concatenate(
    [[0], (_LEVEL_MIN_COUNTS[:-1] + _LEVEL_MIN_COUNTS[1:] - 1) / 2]
)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key. Sorted keys map to sorted shard ids."""
    return _scale_to_range(keys, np.uint64(n_shards))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's packed bit array from distinct ``keys`` and their positive ``counts``."""
    levels = np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right")
    bits = np.zeros(64 + (int(levels.sum()) * BITS_PER_MEMBER + 7) // 8 * 8, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _iter_bit_positions(keys, level, np.uint64(len(bits))):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(
    bits: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level. ``starts`` and ``ends`` give its shard's byte range in ``bits``."""
    n_bits = (8 * (ends - starts)).astype(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(n_bits)
    for level in range(1, len(COUNT_BY_LEVEL)):
        if not len(active):
            break
        present = np.ones(len(active), np.uint8)
        shard_starts = starts[active]
        for positions in _iter_bit_positions(keys[active], level, n_bits[active]):
            present &= bits[shard_starts + (positions >> 3)] >> (positions & 7).astype(
                np.uint8
            )
        active = active[present == 1]
        levels[active] = level
    return levels


def _iter_bit_positions(
    keys: np.ndarray, level: int, n_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the bit positions of the (key, level) members, using double hashing."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
    stride = hashes * GOLDEN_GAMMA
    for _ in range(N_HASHES):
        yield _scale_to_range(hashes, n_bits)
        hashes = hashes + stride


def _scale_to_range(hashes: np.ndarray, limit: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * limit >> np.uint64(32)).view(np.int64)
