"""Near-duplicate detection by 64-bit SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from heatline.llm.arrays import iter_utf8_texts
from heatline.llm.pigeonring import find_spanning_edges
from heatline.llm.text import (
    document_key,
    deduplicate_by_key,
    unique_column_name,
    sanitized_text,
)
from heatline.operators.graphs import connected_components
from heatline.operators.keyed import join_aggregate
from heatline.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text_bytes, shingle_words)
                for text_bytes in iter_utf8_texts(texts)
            ],
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before comparison.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows and
    rows with null ids are preserved; a group with only null ids has a null ``component_id``. Empty
    input yields empty output. Texts are never truncated, and other columns are ignored regardless
    of their names.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    Null ids sort last, and ties are broken by row hash for determinism. Duplicate rows collapse to
    one row, as do all texts with no words. Other columns pass through regardless of their names.
    """
    key_col = unique_column_name(docs, "key")
    canonical_keys = _assign_groups(docs, shingle_words, max_distance).select(
        F.col("leader").alias(key_col)
    )
    deduplicated = deduplicate_by_key(docs, document_key(), key_col)
    return deduplicated.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key)."""
    fingerprint_expr = fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint_expr), "fingerprints"
    )
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("key")), "fingerprints"
    )

    components = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    labelled = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    labelled = materialize(labelled, "components")
    canonical_keys = labelled.groupBy("component").agg(min_key.alias("leader"))
    assignments = join_aggregate(labelled, canonical_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    return fingerprints.join(assignments, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
