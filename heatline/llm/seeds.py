"""Extract seeds from documents, link them to their first occurrences, and chain the links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm import chaining
from heatline.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    chained,
    hash_words_batch,
    split_batches_by_bytes,
    pack_binary,
    mix64,
    unpack_binary,
)
from heatline.llm.packing import (
    Records,
    pack_by_bucket,
    unpack_records,
    find_group_offsets,
    offsets_to_group_ids,
    split_batches_by_words,
    merged,
    aggregate_over_groups,
    packed_schema,
    ranges,
    find_duplicate_indexes,
    taken,
)

NAME = ["doc", "variant"]

_BLOCK_BYTES = 1 << 17
# Broadcast up to this many ids, to avoid sorting unrelated documents for a join.
_MAX_BROADCAST_IDS = 1 << 19

_POSITION_DTYPES = {"doc": np.int64, "variant": np.int32, "at": np.int32}
_SEED_DTYPES = {"seed": np.int64, **_POSITION_DTYPES, "length": np.int32}
_LINK_DTYPES = {
    **_SEED_DTYPES,
    **{f"source_{name}": dtype for name, dtype in _POSITION_DTYPES.items()},
}
_PAIR_KEYS = [*NAME, "source_doc", "source_variant"]
_SEED_POSITIONS_SCHEMA = "seed long, doc long, variant int, at int"
_MATCHES_TYPE = "array<struct<at: int, source_at: int, length: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in chaining.Match._fields])
)


def word_codes(
    docs: DataFrame, seed_words: int, long_words: int, min_words: int
) -> DataFrame:
    """Encode and deduplicate documents, with a four-byte code and a one-byte bitmask per word.

    These are stored in ``codes`` and ``marks``. Bit 0 of a mark flags the start of a short seed,
    and bit 1 the start of a long seed.
    """

    def encode(batches: Batches) -> Batches:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            word_hashes, offsets = hash_words_batch(block["text"])
            sizes = np.diff(offsets)
            n_remaining = np.repeat(offsets[1:], sizes) - np.arange(len(word_hashes))
            long_hashes = _rolling_reduce(word_hashes, long_words, chained)
            is_short_seed = _find_open_syncmers(word_hashes, seed_words) & (
                n_remaining >= seed_words
            )
            is_long_seed = _find_minimisers(
                long_hashes, min_words - long_words + 1, n_remaining >= min_words
            )
            columns = {
                "n_words": sizes.astype(np.int32),
                "codes": pack_binary(word_hashes.astype(np.uint32), offsets),
                "marks": pack_binary(
                    is_short_seed + is_long_seed * np.uint8(2), offsets
                ),
            }
            yield pa.record_batch(
                {name: block[name] for name in ("key", *NAME)} | columns
            )

    key_schema = docs.select("key", *NAME).schema.toNullable()
    schema = (
        key_schema.add("n_words", "integer")
        .add("codes", "binary")
        .add("marks", "binary")
    )
    return docs.mapInArrow(encode, schema).dropDuplicates(NAME)


def prefilter_by_ids(encoded_docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Filter documents by ``ids`` if those are few enough to broadcast, otherwise return them all.

    ``n_ids`` is an upper bound on the number of ids.
    """
    if n_ids > _MAX_BROADCAST_IDS:
        return encoded_docs
    return encoded_docs.join(
        F.broadcast(ids.toDF("doc").distinct()), "doc", "left_semi"
    )


def hash_runs(
    codes: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position."""
    words = np.concatenate([codes, np.zeros(length, np.uint64)])
    weights = mix64(
        np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)
    sums = words[positions] * weights[0]
    for step in range(1, length):
        sums += words[step:][positions] * weights[step]
    return sums.view(np.int64)


def link_seeds(
    encoded_docs: DataFrame, seed_words: int, long_words: int, n_buckets: int
) -> DataFrame:
    """Link marked seeds to their first occurrence, and pack the links into buckets by document.

    Keeps seeds that occur in an earlier document, and all repeated long seeds.
    """

    def bucket_seeds(batches: Batches) -> Batches:
        for batch in split_batches_by_words(batches):
            marks, _ = unpack_binary(batch["marks"])
            for bit, length in ((1, seed_words), (2, long_words)):
                seeds = _extract_seeds(batch, np.flatnonzero(marks & bit != 0), length)
                yield pack_by_bucket(seeds, seeds["seed"], n_buckets)

    def link_bucket(table: pa.Table) -> pa.Table:
        seeds = _link_to_first_occurrence(table)
        seeds = taken(
            seeds, _is_cross_document(seeds) | (seeds["length"] == long_words)
        )
        doc_hashes = chained(*(seeds[name].astype(np.uint64) for name in NAME))
        return pa.Table.from_batches([pack_by_bucket(seeds, doc_hashes, n_buckets)])

    packed = encoded_docs.drop("key").mapInArrow(
        lambda batches: merged(bucket_seeds(batches)), packed_schema(_SEED_DTYPES)
    )
    return packed.groupBy("bucket").applyInArrow(
        link_bucket, packed_schema(_LINK_DTYPES)
    )


def link_windows(
    marked_docs: DataFrame, shifts: range, length: int, n_buckets: int
) -> DataFrame:
    """Return a row linking each window to its first occurrence, if that is in an earlier document.

    Windows are ``length`` words long and start at each offset in ``shifts`` from ``places``.
    """

    def bucket_seeds(batches: Batches) -> Batches:
        for batch in split_batches_by_words(batches):
            codes, offsets = unpack_binary(batch["codes"], np.uint32)
            doc_indexes = np.repeat(
                np.arange(len(batch)), batch["places"].value_lengths()
            )
            positions = offsets[doc_indexes] + batch["places"].flatten().to_numpy()
            starts = np.maximum(positions + shifts.start, offsets[doc_indexes])
            ends = np.minimum(
                positions + shifts.stop, offsets[doc_indexes + 1] - length + 1
            )
            is_window_start = np.zeros(len(codes), bool)
            is_window_start[ranges(starts, np.maximum(starts, ends))[1]] = True
            seeds = _extract_seeds(
                batch, np.flatnonzero(is_window_start), length, keep_last=True
            )
            yield pack_by_bucket(seeds, seeds["seed"], n_buckets)

    def link_bucket(table: pa.Table) -> pa.Table:
        seeds = _link_to_first_occurrence(table)
        return pa.table(taken(seeds, _is_cross_document(seeds)))

    docs = marked_docs.select(*NAME, "n_words", "codes", "places")
    packed = docs.mapInArrow(
        lambda batches: merged(bucket_seeds(batches)), packed_schema(_SEED_DTYPES)
    )
    source_schema = "source_doc long, source_variant int, source_at int"
    return packed.groupBy("bucket").applyInArrow(
        link_bucket, f"{_SEED_POSITIONS_SCHEMA}, length int, {source_schema}"
    )


def unpack_occurrences(links: DataFrame, length: int) -> DataFrame:
    """Unpack the linked seeds of the given length into one row per occurrence.

    ``is_later`` flags occurrences in a later document than their source.
    """

    def unpack_batches(batches: Batches) -> Batches:
        for batch in batches:
            seeds = unpack_records(batch, _LINK_DTYPES)
            seeds = taken(seeds, seeds["length"] == length)
            columns = {name: seeds[name] for name in ("seed", *_POSITION_DTYPES)}
            yield pa.record_batch({**columns, "is_later": _is_cross_document(seeds)})

    return links.mapInArrow(
        unpack_batches, f"{_SEED_POSITIONS_SCHEMA}, is_later boolean"
    )


def find_candidate_chains(links: DataFrame, min_matched: int) -> DataFrame:
    """Find each ``chain`` between a document and a source with at least ``min_matched`` seed words.

    All links of a document must be in the same ``bucket``.
    """

    def build_chains(table: pa.Table) -> pa.Table:
        seeds = unpack_records(table, _LINK_DTYPES)
        matches = _merge_links(taken(seeds, _is_cross_document(seeds)))
        offsets = find_group_offsets(*(matches[name] for name in _PAIR_KEYS))
        is_candidate = np.add.reduceat(matches["length"], offsets[:-1]) >= min_matched
        fields = np.column_stack([matches[name] for name in chaining.Match._fields])
        pair_starts, chains = [], []
        for start, end in zip(
            offsets[:-1][is_candidate].tolist(), offsets[1:][is_candidate].tolist()
        ):
            sorted_matches = sorted(
                map(chaining.Match._make, fields[start:end].tolist())
            )
            for chain in chaining.chains(sorted_matches, 2 * chaining.MARGIN):
                if sum(match.length for match in chain) >= min_matched:
                    pair_starts.append(start)
                    chains.append(chain)
        pairs = {name: matches[name][pair_starts] for name in _PAIR_KEYS}
        return pa.table({**pairs, "chain": pa.array(chains, _MATCHES_ARROW_TYPE)})

    schema = f"doc long, variant int, source_doc long, source_variant int, chain {_MATCHES_TYPE}"
    return links.groupBy("bucket").applyInArrow(build_chains, schema)


def _link_to_first_occurrence(table: pa.Table) -> Records:
    """Return a bucket's repeated seeds, each with its first occurrence as the source."""
    seeds = unpack_records(table, _SEED_DTYPES)
    seeds = taken(seeds, find_duplicate_indexes(seeds["seed"]))
    offsets = find_group_offsets(seeds["seed"])
    is_first = True
    for name, dtype in _POSITION_DTYPES.items():
        values = np.where(is_first, seeds[name], np.iinfo(dtype).max)
        seeds[f"source_{name}"] = aggregate_over_groups(np.minimum, values, offsets)
        is_first &= seeds[name] == seeds[f"source_{name}"]
    return seeds


def _is_cross_document(seeds: Records) -> np.ndarray:
    return (seeds["doc"] != seeds["source_doc"]) | (
        seeds["variant"] != seeds["source_variant"]
    )


def _merge_links(links: Records) -> Records:
    """Vectorised `chaining.merge_seeds` for many document pairs. Matches are grouped by pair."""
    diagonal_keys = [
        *(links[name] for name in _PAIR_KEYS),
        links["source_at"] - links["at"],
    ]
    order = np.lexsort([links["at"], *reversed(diagonal_keys)])
    starts = (
        offsets_to_group_ids(
            find_group_offsets(*(values[order] for values in diagonal_keys))
        )
        << 32
    )
    starts += links["at"][order]
    max_ends = np.maximum.accumulate(starts + links["length"][order])
    offsets = find_group_offsets(np.cumsum(starts > np.roll(max_ends, 1)))
    lengths = max_ends[offsets[1:] - 1] - starts[offsets[:-1]]
    return taken(links, order[offsets[:-1]]) | {"length": lengths}


def _extract_seeds(
    batch: pa.RecordBatch, positions: np.ndarray, length: int, keep_last: bool = False
) -> Records:
    """Extract the seeds at sorted ``positions`` in the batch's concatenated words."""
    codes, offsets = unpack_binary(batch["codes"], np.uint32)
    hashes = hash_runs(codes, positions, length)
    keep_mask = _thin_overlapping_seeds(hashes, positions, length, keep_last)
    hashes = hashes[keep_mask]
    positions = positions[keep_mask]
    doc_indexes = offsets_to_group_ids(np.searchsorted(positions, offsets))
    return {
        "seed": hashes,
        **{name: batch[name].to_numpy()[doc_indexes] for name in NAME},
        "at": (positions - offsets[doc_indexes]).astype(np.int32),
        "length": np.full(len(positions), length, np.int32),
    }


def _rolling_reduce(
    values: np.ndarray, length: int, combine, direction: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling. Windows wrap around the ends."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values, np.roll(values, -direction * step))
        window_size = window_size + step
    return values


def _find_open_syncmers(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Flag open syncmers (Edgar, PeerJ 2021): n-grams whose middle word has the minimum hash."""
    return np.roll(word_hashes, -(length // 2)) == _rolling_reduce(
        word_hashes, length, np.minimum
    )


def _find_minimisers(
    hashes: np.ndarray, window: int, is_valid_window: np.ndarray
) -> np.ndarray:
    """Flag hashes that are the minimum of at least one window contained in a single text."""
    window_min = _rolling_reduce(hashes, window, np.minimum) * is_valid_window
    return _rolling_reduce(window_min, window, np.maximum, direction=-1) == hashes


def _thin_overlapping_seeds(
    hashes: np.ndarray, positions: np.ndarray, length: int, keep_last: bool
) -> np.ndarray:
    """Return a mask that keeps a self-overlapping seed ("la la la") once per ``length`` words."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(hashes) != 0) | (np.diff(positions) >= length)
    tiles = (positions - np.maximum.accumulate(positions * is_run_start)) // length
    return (
        is_run_start
        | (tiles != np.roll(tiles, 1))
        | (np.roll(is_run_start, -1) & keep_last)
    )
