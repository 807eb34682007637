"""Tests for exact and near-duplicate passage detection and optimal seed chaining."""

import os
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from difflib import SequenceMatcher

import numpy as np
import pytest

from heatline.llm import chaining, holders, packing, queries, screening
from heatline.llm.passages import remove_repeated_passages, find_repeated_passages
from heatline.llm.seeds import word_codes
from heatline.scratch import materialize_bucketed, short_lived_scratch
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    perturb_text,
    sort_rows,
    generate_text,
)


def test_fenwick_tree_chain_scores_match_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        seeds = [
            (rng.randrange(300), rng.randrange(300), rng.randint(1, 9))
            for _ in range(40)
        ]
        matches, best_scores = chaining.merge_seeds(seeds), []
        for curr in matches:
            predecessor_scores = [
                score
                - chaining.GAP_COST
                * (curr.at - prev.end + curr.source_at - prev.source_end)
                for prev, score in zip(matches, best_scores)
                if prev.end <= curr.at and prev.source_end <= curr.source_at
            ]
            best_scores.append(curr.length + max([0, *predecessor_scores]))
        assert chaining.score_chains(matches)[0] == pytest.approx(best_scores)
        assert (
            sorted(match for chain in chaining.chains(matches, 50) for match in chain)
            == matches
        )


def test_copies_of_frequent_passage_link_only_to_first_occurrence(spark):
    shared = generate_text(1000, 50)
    too_short = generate_text(1001, 45)
    rows = [(i, f"{'own%d ' % i * i}{shared} end{i}") for i in range(300)]
    rows += [(400 + i, f"a{i} {too_short} z{i}") for i in range(20)]
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [(i, 0, i, i + 49, 0, 49, 1.0) for i in range(1, 300)]


def test_finds_edited_passages_only_above_similarity_threshold(spark):
    def embed_passage(doc_id, passage):
        return (
            doc_id,
            f"{generate_text(doc_id, 100)} {passage} {generate_text(-doc_id - 5000, 100)}",
        )

    passages = [generate_text(2000 + i, 120) for i in range(60)]
    rows = [embed_passage(i, passage) for i, passage in enumerate(passages)]
    rows += [
        embed_passage(100 + i, perturb_text(passage, i, every=9))
        for i, passage in enumerate(passages)
    ]
    rows += [
        embed_passage(200 + i, perturb_text(passage, 99 + i, every=3))
        for i, passage in enumerate(passages)
    ]
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert sorted(row[:2] for row in actual) == [(100 + i, i) for i in range(60)]
    for row in actual:
        assert (
            abs(row.source_first_word - 100) <= 4
            and abs(row.source_last_word - 219) <= 4
        )
        assert 0.85 < row.similarity < 0.92


def test_reordered_passages_are_reported_separately(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 60)
    rows = [(1, f"{first} {second}"), (2, f"{second} {first}")]
    assert collect_sorted_rows(find_repeated_passages(documents(spark, rows))) == [
        (2, 1, 0, 59, 200, 259, 1.0),
        (2, 1, 60, 259, 0, 199, 1.0),
    ]


def test_finds_passage_when_earlier_documents_contain_all_its_fragments(spark):
    words = generate_text(1, 70).split()
    fragments = {start: " ".join(words[start : start + 45]) for start in range(26)}
    rows = [
        (i, f"{'x%d ' % i * 30}{fragment}{' y%d' % i * 30}")
        for i, fragment in fragments.items()
    ]
    rows += [(100 + i, f"a{i} {' '.join(words)} z{i}") for i in range(3)]
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [(101, 100, 1, 70, 1, 70, 1.0), (102, 100, 1, 70, 1, 70, 1.0)]


def replace_words(text, positions, prefix="edit"):
    # The replacement words are synthetic test data.
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def test_finds_edited_passage_when_earlier_documents_contain_its_fragments(spark):
    passage = generate_text(1, 70)
    fragments = [" ".join(passage.split()[:45]), " ".join(passage.split()[25:])]
    rows = list(enumerate([*fragments, passage, replace_words(passage, {35})], 1))
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [(4, 3, 0, 69, 0, 69, 69 / 70)]


def test_candidate_sources_are_tried_until_one_matches(spark):
    passage = generate_text(1, 56)
    # These decoys look like matches, but their trailing words do not offset the preceding edit cost.
    rows = [(i, replace_words(passage, range(46, 53), f"decoy{i}-")) for i in range(10)]
    rows += [
        (10, " ".join(passage.split()[20:])),
        (11, passage),
        (12, replace_words(passage, {25})),
    ]
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [(12, 11, 0, 55, 0, 55, 55 / 56)]


def test_finds_passages_with_evenly_spaced_edits(spark):
    cases = [(59, range(5, 59, 6)), (54, range(4, 54, 5)), (50, range(3, 40, 4))]
    cases += [(50, range(10, 47, 4)), (499, range(4, 499, 5))]
    rows, expected = [], []
    for i, (n, positions) in enumerate(cases * 10):
        rows += [
            (i, generate_text(i, n)),
            (100 + i, replace_words(generate_text(i, n), positions)),
        ]
        expected.append((100 + i, i, 0, n - 1, 0, n - 1, (n - len(positions)) / n))
    assert (
        collect_sorted_rows(find_repeated_passages(documents(spark, rows))) == expected
    )


def test_finds_every_pair_that_aligns_from_a_shared_ngram(spark):
    rng, rows, expected = random.Random(0), [], set()
    for i in range(600):
        source, words = generate_text(i, rng.randint(50, 160)).split(), []
        # Apply random substitutions, deletions and insertions, up to and beyond the edit limit.
        for word in source:
            new_words = [f"edit{i}"] * rng.choice([1, 1, 1, 1, 6])
            words += (
                [word]
                if rng.random() > 0.15
                else rng.choice([new_words, [], [word, *new_words]])
            )
        rows += [(i, " ".join(source)), (1000 + i, " ".join(words))]
        positions = {
            tuple(source[pos : pos + 4]): pos for pos in range(len(source) - 3)
        }
        ngrams = ((pos, tuple(words[pos : pos + 4])) for pos in range(len(words)))
        seeds = chaining.merge_seeds(
            (pos, positions[ngram], 4) for pos, ngram in ngrams if ngram in positions
        )
        for chain in chaining.chains(seeds, 128):
            if any(
                chaining.passages(chaining.align_chain(chain, words, source), 50, 0.8)
            ):
                expected.add((1000 + i, i))
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert 200 < len(expected) < 600 and not expected - {row[:2] for row in actual}


def test_removes_later_occurrences_and_preserves_edge_case_rows(spark):
    duplicates = [
        (20, f"  Mine.\n{generate_text(7, 80)}\nMine too.", "  Mine.\nMine too."),
        (None, generate_text(11, 60_000), ""),
        (31, "la " * 3000, ""),
    ]
    unchanged = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        (30, "la " * 3000),
        (32, f"{generate_text(5, 99)} " * 2),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, unchanged + duplicates))
    expected = unchanged + [
        (doc_id, remaining_text) for doc_id, _, remaining_text in duplicates
    ]
    assert corpora.assert_columns_preserved(
        remove_repeated_passages(docs), docs
    ) == sort_rows(expected)
    assert find_repeated_passages(docs.limit(0)).isEmpty()
    assert find_repeated_passages(docs.where("doc_id IN (1, 2)")).isEmpty()


def test_large_text_is_not_replicated_per_chain(spark):
    rows = [(1, "la " * 300), (2, "la " * 300_000)]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows)), "text"
    ) == [("",), (rows[0][1],)]


def get_file_sizes(directories):
    sizes = {}
    for parent, _, names in (
        entry for directory in directories for entry in os.walk(directory)
    ):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[parent, name] = os.path.getsize(os.path.join(parent, name))
    return sizes


def test_disk_usage_is_bounded_with_common_phrases(spark):
    # The synthetic vocabulary is so small that almost half of all 4-grams are shared.
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(36)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=500))) for i in range(2000)]
    for i in range(30):
        rows += [
            (3000 + i, generate_text(i, 54)),
            (4000 + i, replace_words(generate_text(i, 54), range(4, 54, 5))),
        ]
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    directories = [
        spark.conf.get("spark.checkpoint.dir"),
        *block_manager.localDirsString(),
    ]
    initial_sizes = get_file_sizes(directories)
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
        )
        while wait([future], 0.1).not_done:
            sizes = get_file_sizes(directories)
            peak_bytes = max(
                peak_bytes,
                sum(sizes[file] for file in sizes.keys() - initial_sizes.keys()),
            )
    assert future.result() == [
        (4000 + i, 3000 + i, 0, 53, 0, 53, 44 / 54) for i in range(30)
    ]
    assert peak_bytes < 5 * sum(len(text) for _, text in rows)


def test_long_texts_are_not_reshuffled_for_short_passages(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    settings({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"})
    rows = [
        (i, f"{generate_text(i, 4999)} own{i} {generate_text(1000 + i % 50, 60)}")
        for i in range(100)
    ]
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    directories = list(block_manager.localDirsString())
    initial_sizes, sizes = get_file_sizes(directories), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
        )
        while wait([future], 0.1).not_done:
            sizes |= get_file_sizes(directories)
    assert future.result() == [
        (50 + i, i, 5000, 5059, 5000, 5059, 1.0) for i in range(50)
    ]
    shuffle_bytes = sum(
        sizes[file]
        for file in sizes.keys() - initial_sizes
        if file[1].endswith(".data")
    )
    # Each word is shuffled once: 5 bytes, plus 19 for its n-gram and a quarter of a 28-byte seed.
    assert 0 < shuffle_bytes < (5 + 19 + 7) * 100 * 5060


def test_bucketed_scratch_table_is_not_shuffled_in_join_and_is_cleaned_up(spark):
    initial_tables = spark.catalog.listTables()
    with short_lived_scratch():
        bucketed_df = materialize_bucketed(spark.range(100), "numbers", ["id"])
        joined_df = bucketed_df.join(
            spark.range(5).selectExpr("2 * id AS id").hint("merge"), "id"
        )
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert collect_sorted_rows(joined_df) == [(0,), (2,), (4,), (6,), (8,)]
        assert spark.catalog.listTables() == initial_tables
    directories = os.listdir(
        os.path.join(spark.conf.get("spark.checkpoint.dir"), "heatline")
    )
    assert not any(name.startswith("numbers-") for name in directories)


def test_packed_batches_merge_into_one_row_per_bucket():
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 5000)
    packed = (
        packing.pack_by_bucket({"seed": batch}, batch, 20)
        for batch in np.split(seeds, range(0, 999, 9))
    )
    assert list(packing.merged(packed)) == [
        packing.pack_by_bucket({"seed": seeds}, seeds, 20)
    ]


@pytest.fixture
def n_screened(spark, monkeypatch):
    """Return an accumulator counting the n-grams passed to screening with their context words."""
    counter = spark.sparkContext.accumulator(0)
    original_screen = screening.promising_pairs

    def count_and_screen(contexts, *args):
        counter.add(len(contexts))
        return original_screen(contexts, *args)

    monkeypatch.setattr(screening, "promising_pairs", count_and_screen)
    return counter


def embed_line_in_document(doc_id, line):
    # Pad with synthetic words unique to this document.
    unique_words = [f"own{doc_id}-{i}" for i in range(43)]
    return " ".join([*unique_words[:20], line, *unique_words[20:]])


def test_common_phrase_without_shared_context_skips_screening(spark, n_screened):
    rows = [
        (i, embed_line_in_document(i, "on the other hand it is said that"))
        for i in range(500)
    ]
    assert find_repeated_passages(documents(spark, rows)).isEmpty()
    assert n_screened.value == 0


def test_duplicates_not_needed_by_later_documents_skip_screening(spark, n_screened):
    rows = [(i, embed_line_in_document(i, generate_text(1, 60))) for i in range(500)]
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [(i, 0, 20, 79, 20, 79, 1.0) for i in range(1, 500)]
    assert n_screened.value == 0


def test_texts_with_same_doc_id_are_screened_against_each_other(spark):
    ids = [None, -(2**63), 7]
    rows = [(doc_id, generate_text(i, 54)) for i, doc_id in enumerate(ids)]
    rows += [(doc_id, replace_words(text, range(4, 54, 5))) for doc_id, text in rows]
    actual = find_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    assert actual == [(doc_id, doc_id, 0, 53, 0, 53, 44 / 54) for doc_id in ids]


def assert_passages_are_found_by_a_common_line(spark, n_candidates):
    line = " ".join(f"line{i}" for i in range(16))
    rows = [(i, embed_line_in_document(i, line)) for i in range(n_candidates)]
    # The edits leave no matching 4-gram outside the common line.
    positions = {*range(3, 20, 4), *range(36, 53, 4), 55}
    source_ids = range(0, n_candidates, 97)
    rows += [
        (n_candidates + i, replace_words(rows[i][1], positions, f"edit{i}-"))
        for i in source_ids
    ]
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [(n_candidates + i, i, 0, 58, 0, 58, 48 / 59) for i in source_ids]


def test_all_candidates_sharing_a_line_are_screened_without_replication(
    spark, n_screened
):
    assert_passages_are_found_by_a_common_line(spark, 10_000)
    assert 10_000 <= n_screened.value < 11_000


def test_no_candidates_are_dropped_across_grid_cells(spark, monkeypatch):
    monkeypatch.setattr(holders, "_CELL_ROWS", 150)
    assert_passages_are_found_by_a_common_line(spark, 1000)


def test_no_ngrams_are_dropped_across_block_slices(spark, monkeypatch):
    monkeypatch.setattr(packing, "_BLOCK_WORDS", 500)
    monkeypatch.setattr(packing, "_MERGED_BYTES", 20_000)
    monkeypatch.setattr(holders, "_BLOCK_WORDS", 2500)
    assert_passages_are_found_by_a_common_line(spark, 1000)


def test_lines_preceded_by_rare_and_frequent_words_match_in_either_order(
    spark, monkeypatch
):
    monkeypatch.setattr(holders, "_CELL_ROWS", 150)
    line = " ".join(f"line{i}" for i in range(22))
    rows = [(i, embed_line_in_document(i, line)) for i in range(1, 600)]
    positions = {*range(4, 21, 4), *range(42, 59, 4), 61}
    rows += [
        (0, replace_words(rows[300][1], positions, "a")),
        (600, replace_words(rows[400][1], positions, "z")),
    ]
    actual = collect_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert actual == [
        (301, 0, 0, 64, 0, 64, 54 / 65),
        (600, 401, 0, 64, 0, 64, 54 / 65),
    ]


def test_boundaries_of_shared_periodic_sequences_are_screened(spark):
    docs = documents(spark, [(i, "la " * 38 + "lo " * 38) for i in range(2)])
    encoded_df = word_codes(
        docs.selectExpr("0 AS key", "doc_id doc", "0 variant", "text"), 5, 25, 50
    )
    texts_df = encoded_df.selectExpr("*", "CAST(NULL AS array<int>) AS spans")
    ngrams_df = holders.shared_runs(texts_df, 152, 4, 50, 0.8)
    assert [row.at for row in ngrams_df.select("runs.at").collect()] == [
        [0, 34, 38, 72]
    ] * 2


def test_matching_blocks_agree_with_difflib():
    rng = random.Random(0)
    for vocab_size in [1, 2, 5, 30, 400] * 100:
        left, right = (
            rng.choices(range(vocab_size), k=rng.randrange(120)) for _ in range(2)
        )
        blocks = SequenceMatcher(
            None, left, right, autojunk=False
        ).get_matching_blocks()
        assert sorted(chaining.find_matching_blocks(left, right)) == blocks[:-1]


def assert_exact_repeats_are_covered(passages_df, rows):
    covered, first_seen = defaultdict(set), {}
    for row in passages_df.collect():
        assert row.source_doc_id < row.doc_id and row.similarity >= 0.8
        covered[row.doc_id].update(range(row.first_word, row.last_word + 1))
    for doc_id, text in sorted(rows):
        words = corpora.split_on_whitespace(text)
        repeated = defaultdict(set)
        for n in (5, 50):
            for start in range(len(words) - n + 1):
                if (
                    first_seen.setdefault(hash(tuple(words[start : start + n])), doc_id)
                    < doc_id
                ):
                    repeated[n].update(range(start, start + n))
        assert repeated[50] <= covered[doc_id]
        assert len(covered[doc_id] & repeated[5]) >= len(covered[doc_id]) / 2


def test_covers_every_exact_repeat_in_mix_of_shared_and_periodic_segments(spark):
    rng = random.Random(0)
    shared_words = generate_text(1, 1500).split()

    def generate_segment():
        start = rng.randrange(1400)
        length = rng.randint(20, 130)
        periodic_words = shared_words[: rng.choice([1, 1, 2, 7, 30])] * length
        unique_words = generate_text(rng.randrange(10**9), length).split()
        return " ".join(
            rng.choice(
                [
                    shared_words[start:],
                    shared_words[start:],
                    periodic_words,
                    unique_words,
                ]
            )[:length]
        )

    rows = [
        (i, " ".join(generate_segment() for _ in range(rng.randint(1, 5))))
        for i in range(300)
    ]
    assert_exact_repeats_are_covered(
        find_repeated_passages(documents(spark, rows)), rows
    )


def test_query_covers_every_exact_repeat(spark, sample_dir):
    rows = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_exact_repeats_are_covered(queries.repeated_passages(spark, sample_dir), rows)
