"""Connect all fingerprints within a Hamming distance using the pigeonring principle.

Split the 64 bits into a ring of ``m = distance + 1`` segments. If two fingerprints are within the
distance, there is a starting segment from which *every* chain of ``l`` consecutive segments differs
in at most ``l * distance / m`` bits (Qin and Xiao, PVLDB 2018): none in the first segment, one in
the first two, and so on. Filtering on this condition therefore produces no false negatives.

The first two steps of the chain form the shuffle key: the first segment, plus the second with one
part masked out to allow for a differing bit. The remaining steps prune candidates within each
bucket before the full distance check. Oversized buckets are split again on the bits that vary among
their members, which bounds the number of fingerprints that a task compares pairwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.arrays import Batches, lengths_to_offsets
from heatline.operators.keyed import join_aggregate
from heatline.operators.routing import union_all
from heatline.scratch import materialize_with_count

_PARTS_OF_SECOND_SEGMENT = 4
_POPCOUNT_TABLE = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 512
) -> DataFrame:
    """Return edges ``a``-``b`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each bucket emits a spanning forest instead of all matching pairs. The connected components are
    the same, but the edge count of a dense group is linear in its size. ``bucket_size`` bounds the
    work per bucket and does not affect connectivity.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15.")
    segments = _split_evenly(list(range(64)), max_distance + 1)
    assignments = fingerprints.select(
        "fingerprint", F.inline(_build_bucket_keys(segments))
    )
    final_assignments = _split_oversized_buckets(
        assignments, max_distance, max(bucket_size, 2**max_distance)
    )
    buckets = final_assignments.groupBy("start", "bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    masks = np.array([_build_bitmask(segment) for segment in segments], np.int64)

    def build_edges(batches: Batches) -> Batches:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            starts = np.repeat(batch["start"].to_numpy(), sizes)
            roots = members[
                _build_spanning_forest(members, sizes, starts, masks, max_distance)
            ]
            yield pa.record_batch(
                {"a": roots[roots != members], "b": members[roots != members]}
            )

    candidate_buckets = buckets.where("size(members) > 1").selectExpr(
        "start", "sort_array(members) members"
    )
    return candidate_buckets.mapInArrow(build_edges, "a long, b long")


def find_viable_chains(
    xor_values: np.ndarray, starts: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indexes of XORed pairs whose chains from ``starts`` meet every distance bound."""
    candidates = np.arange(len(xor_values))
    distances = 0
    for step in range(len(masks) - 1):
        distances = distances + _popcount(
            xor_values[candidates] & masks[(starts[candidates] + step) % len(masks)]
        )
        within_bound = distances * len(masks) <= (step + 1) * max_distance
        candidates = candidates[within_bound]
        distances = distances[within_bound]
    return candidates


def _build_bucket_keys(segments: list[list[int]]) -> Column:
    """Build one bucket key for each ``start`` segment and masked-out part of the next segment."""
    keys = []
    for start, segment in enumerate(segments):
        next_segment = segments[(start + 1) % len(segments)]
        for part in _split_evenly(next_segment, _PARTS_OF_SECOND_SEGMENT):
            mask = F.lit(
                _build_bitmask(segment)
                | _build_bitmask(next_segment) & ~_build_bitmask(part)
            ).cast("long")
            bucket = F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))
            keys.append(F.struct(F.lit(start).alias("start"), bucket.alias("bucket")))
    return F.array(*keys)


def _split_oversized_buckets(
    assignments: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split buckets with more than ``bucket_size`` rows without losing any matching pairs.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` masks. A
    pair within ``max_distance`` agrees on all bits of at least one mask, so it still shares a
    bucket. Each pass fixes more bits, which bounds the number of passes.
    """
    split_masks = F.expr(f"""transform(sequence(0, {max_distance}), hand -> aggregate(
                filter(bits, (bit, i) -> i % {max_distance + 1} = hand),
                0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
    varying_bits_expr = "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    final_assignments = []
    while True:
        bucket_stats = assignments.groupBy("bucket").agg(
            F.count("*").alias("n"), F.expr(varying_bits_expr)
        )
        oversized_buckets = bucket_stats.where(F.col("n") > bucket_size).selectExpr(
            "bucket",
            "filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1) AS bits",
        )
        oversized_buckets = oversized_buckets.select(
            "bucket", split_masks.alias("hands")
        )
        oversized_buckets, n_oversized = materialize_with_count(
            oversized_buckets, "crowded-buckets", F.lit(True)
        )
        if not n_oversized:
            return union_all(*final_assignments, assignments)
        joined_df = join_aggregate(assignments, oversized_buckets, ["bucket"], "left")
        final_assignments.append(joined_df.where("hands IS NULL").drop("hands"))
        assignments = joined_df.withColumn("hand", F.explode("hands")).selectExpr(
            "fingerprint",
            "start",
            "xxhash64(bucket, hand, fingerprint & hand) AS bucket",
        )


def _build_spanning_forest(
    members: np.ndarray,
    sizes: np.ndarray,
    starts: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the lowest index in each member's connected component, given concatenated buckets."""
    roots = left = np.arange(len(members))
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        xor_values = members[left] ^ members[left + offset]
        candidates = find_viable_chains(xor_values, starts[left], masks, max_distance)
        matches = left[candidates[_popcount(xor_values[candidates]) <= max_distance]]
        roots = _union_components(roots, matches, matches + offset)
    return roots


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disconnected := roots[a] != roots[b]).any():
        a = roots[a[is_disconnected]]
        b = roots[b[is_disconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _popcount(values: np.ndarray) -> np.ndarray:
    per_byte = _POPCOUNT_TABLE[values.view(np.uint8)].view(np.int64)
    return (per_byte * 0x0101010101010101) >> 56


def _split_evenly(bits: list[int], n_parts: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(bits, n_parts)]


def _build_bitmask(bits: list[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)
