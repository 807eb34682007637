"""SimHash fingerprints and near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from heatline.llm import queries
from heatline.llm.pigeonring import find_spanning_edges, find_viable_chains
from heatline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def simhash(text):
    words = corpora.split_on_whitespace(text)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def group_by_hamming_distance(fingerprints, distance=3):
    fingerprints = set(fingerprints)
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return find_connected_components(fingerprints, pairs)


def expected_components(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    components = group_by_hamming_distance(f for _, f in fingerprints)
    return sort_rows(
        (
            doc_id,
            f,
            min(
                (i for i, g in fingerprints if g in components[f] and i is not None),
                default=None,
            ),
        )
        for doc_id, f in fingerprints
    )


def generate_fingerprint_clusters(n_clusters, cluster_size, max_bit_flips):
    rng, fingerprints = random.Random(1), set()
    for _ in range(n_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_bit_flips))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 512), (3, 40), (1, 512), (5, 512), (0, 8)]
)
def test_spanning_edges_match_brute_force_components(spark, distance, bucket_size):
    fingerprints = sorted(
        {
            *generate_fingerprint_clusters(1, 500, 4),
            *generate_fingerprint_clusters(300, 2, distance + 1),
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(f,) for f in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, bucket_size)
    )
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_chains_over_distance_threshold_are_pruned_before_verification():
    masks = np.array([0xFFFF << 16 * i for i in range(4)], np.uint64).view(np.int64)
    segment_distances = [
        (0, 1, 1, 1),
        (0, 0, 2, 9),
        (1, 0, 0, 0),
        (0, 2, 0, 0),
        (0, 1, 2, 0),
    ]
    differences = [
        sum((2**n - 1) << 16 * i for i, n in enumerate(d)) for d in segment_distances
    ]
    assert find_viable_chains(
        np.array(differences), np.zeros(5, int), masks, 3
    ).tolist() == [0, 1]


def test_groups_edge_case_rows(spark):
    docs = corpora.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = [
        (i, f % 2**64, group)
        for i, f, group in find_near_duplicate_groups(docs).collect()
    ]
    assert sort_rows(actual) == expected_components(EDGE_CASE_ROWS)
    assert find_near_duplicate_groups(docs.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(20, 3000)
    duplicates = [(100 + i, long_text) for i in range(50)] + [
        (99, long_text + " more"),
        (None, long_text.lower()),
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + duplicates)
    )
    blank_duplicates = {(2, ""), (3, EDGE_CASE_ROWS[2][1]), (None, None)}
    expected = {row[:2] for row in EDGE_CASE_ROWS} - blank_duplicates | {
        (99, long_text + " more")
    }
    assert corpora.assert_columns_preserved(
        drop_near_duplicates(docs), docs
    ) == sort_rows(expected)


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    expected = expected_components(
        corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(queries.simhash_groups(spark, sample_dir))
    assert actual == [(doc_id, f"{f:016x}", group) for doc_id, f, group in expected]
