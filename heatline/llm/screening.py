"""Find pairs of seed occurrences that may share a passage, using only their context windows.

A context window covers the ``min_words`` words before a seed and twice as many from its start, at
one byte per word. Byte collisions can only overestimate the similarity of a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import shake_128

import numpy as np

from heatline.llm.arrays import lengths_to_offsets
from heatline.llm.chaining import EDIT_COST
from heatline.llm.packing import (
    Records,
    find_group_offsets,
    aggregate_over_groups,
    slice_by_size,
    ranges,
)

# A passage starts and ends with a run of matching words whose score exceeds the cost of one edit.
# This is also the n-gram length used in this module.
_END_WORDS = EDIT_COST + 1
_TILE_SIZE = 512
_BATCH_PAIRS, _BATCH_HITS = 1024, 1 << 16
# Up to this many pairs per row of a cell, aligning is faster than counting shared n-grams.
_FEW_PAIRS = 3
# Above this many shared n-grams per pair, index hits are not enumerated individually.
_MANY_HITS = 6
# Cell and position capacity of an index key, then sentinels for the word preceding an n-gram.
_INDEX_CELLS, _PLACES = 256, 1 << 22
_OWN_START, _OTHER_START, _AT_SEED = 256, 257, 258
_RUN_STEP = 512 * _PLACES
_BYTE_ONES = np.uint64(0x0101010101010101)


def pad_with_noise(text: bytes, min_words: int) -> bytes:
    """Pad a text with noise derived from its hash, so that every seed has a full context window."""
    noise = shake_128(text).digest(3 * min_words)
    return noise[:min_words] + text + noise[min_words:]


def find_seed_dense_words(
    is_shared: np.ndarray,
    offsets: np.ndarray,
    length: int,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a mask of the words that may be in a passage or its source, given the shared seeds.

    An edit breaks at most ``length`` seeds, so a passage and its source each lie in a span of at
    least ``min_words`` words with a minimum density of shared seeds.
    """
    n_words, sizes = len(is_shared), np.diff(offsets)
    # A source can be shorter than its passage.
    is_candidate = np.repeat(sizes < min_words, sizes)
    if n_words >= min_words:
        min_density = max(0.0, 1 - length * (1 - min_similarity))
        # Start each text's scores far below the previous text's, so that no span crosses texts.
        penalties = np.repeat(np.arange(len(sizes)) * (2.0 * n_words + length), sizes)
        scores = (
            np.cumsum(is_shared) - min_density * np.arange(1, n_words + 1) - penalties
        )
        prefix_min = (
            np.minimum.accumulate(scores - is_shared)[: n_words - min_words + 1]
            + min_density
        )
        suffix_max = np.maximum.accumulate(scores[::-1])[::-1][min_words - 1 :]
        is_dense = suffix_max - prefix_min >= 1 - length - 1e-3
        edges = np.flatnonzero(np.diff(is_dense, prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            is_candidate[start : end + min_words - 1] = True
    return is_candidate


def promising_pairs(
    around: np.ndarray,
    ranks: np.ndarray,
    cells: np.ndarray,
    roles: Records,
    min_similarity: float,
    n_wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query row with its first ``n_wanted`` lower-ranked candidate sources in its cell.

    Rows must be sorted by cell and document, and pairs are returned in sorted order. ``cells``
    increases with each new cell, and ``ranks`` with each new cell or document. ``roles`` flags
    query rows (``asks``) and source rows (``holds``). Pairs with the same nonzero preceding word
    (``before``) are skipped, because the seed starting at that word covers them.
    """
    sources = np.flatnonzero(roles["holds"] & np.isin(cells, cells[roles["asks"]]))
    # Deduplicate each cell's sources by context window, and screen only the first occurrence.
    seen = {}
    contexts = around[sources].view(f"V{around.shape[1]}").ravel().tolist()
    keys = zip(cells[sources].tolist(), roles["before"][sources].tolist(), contexts)
    canonical = np.fromiter(
        map(seen.setdefault, keys, sources.tolist()), np.int64, len(sources)
    )
    distinct = sources[canonical == sources]
    rows, candidates = _find_first_candidates(
        around, ranks, cells, roles, distinct, min_similarity, n_wanted
    )

    source_keys = np.sort(canonical << 32 | sources)
    starts = np.searchsorted(source_keys, candidates << 32)
    ends = np.searchsorted(
        source_keys, candidates << 32 | np.searchsorted(ranks, ranks[rows])
    )
    ends = np.minimum(ends, starts + n_wanted)
    offsets = find_group_offsets(rows)
    pairs = [rows[:0]]
    for chunk in slice_by_size(
        np.diff(lengths_to_offsets(ends - starts)[offsets]), _BATCH_HITS
    ):
        row_slice = slice(offsets[chunk.start], offsets[chunk.stop])
        i, j = ranges(starts[row_slice], ends[row_slice])
        pair_keys = np.sort(rows[row_slice][i] << 32 | source_keys[j].astype(np.uint32))
        n_before = np.arange(len(pair_keys)) - np.searchsorted(
            pair_keys, pair_keys >> 32 << 32
        )
        pairs.append(pair_keys[n_before < n_wanted])
    return np.divmod(np.concatenate(pairs), 1 << 32)


def _find_first_candidates(
    around: np.ndarray,
    ranks: np.ndarray,
    cells: np.ndarray,
    roles: Records,
    sources: np.ndarray,
    min_similarity: float,
    n_wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `promising_pairs` restricted to the given source rows."""
    prev_words = roles["before"]
    starts = np.searchsorted(cells[sources], cells)
    ends = np.searchsorted(ranks[sources], ranks)
    n_earlier = (ends - starts) * roles["asks"]
    is_active = n_earlier > 0
    n_selected = np.zeros(len(around), np.int64)
    offsets = find_group_offsets(cells)
    n_sources = aggregate_over_groups(np.maximum, n_earlier, offsets)
    n_rows = n_sources + aggregate_over_groups(
        np.add, is_active.astype(np.int64), offsets
    )
    is_small = aggregate_over_groups(np.add, n_earlier, offsets) <= _FEW_PAIRS * n_rows

    def is_eligible(own: np.ndarray, others: np.ndarray) -> np.ndarray:
        word = prev_words[others]
        return (
            is_active[own]
            & (ranks[own] > ranks[others])
            & ((prev_words[own] != word) | (word == 0))
        )

    def generate_candidates() -> Iterator[np.ndarray]:
        queries = np.flatnonzero(is_active & is_small)
        for chunk in slice_by_size(n_earlier[queries], _BATCH_HITS):
            i, j = ranges(starts[queries[chunk]], ends[queries[chunk]])
            own, others = queries[chunk][i], sources[j]
            yield np.column_stack([own, others])[is_eligible(own, others)]
        queries = np.flatnonzero(is_active & ~is_small)
        for batch in np.split(
            queries, find_group_offsets(cells[queries])[_INDEX_CELLS::_INDEX_CELLS]
        ):
            for own in _iter_chunks(batch, _PLACES // around.shape[1]):
                last_in_cell = own[find_group_offsets(cells[own])[1:] - 1]
                others = sources[ranges(starts[last_in_cell], ends[last_in_cell])[1]]
                yield from _filter_by_shared_runs(
                    around, cells, own, others, is_active, is_eligible, min_similarity
                )

    def filter_pairs(
        batches: Iterable[np.ndarray], score_fn: Callable, size: int
    ) -> Iterator[np.ndarray]:
        for pairs in _rebatch(batches, size):
            if len(pairs := pairs[is_active[pairs[:, 0]]]):
                yield pairs[_can_align(*around[pairs.T], min_similarity, score_fn)]

    selected = []
    prefiltered = filter_pairs(
        generate_candidates(), _extension_upper_bounds, 4 * _BATCH_PAIRS
    )
    for pairs in filter_pairs(prefiltered, _score_extensions, _BATCH_PAIRS):
        for row, source_row in pairs.tolist():
            if is_active[row]:
                n_selected[row] += 1
                is_active[row] = n_selected[row] < n_wanted
                selected.append((row, source_row))
    rows, source_rows = np.array(sorted(selected), np.int64).reshape(-1, 2).T
    return rows, source_rows


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _rebatch(batches: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= size:
            yield from np.array_split(np.concatenate(buffer), n_buffered // size)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _filter_by_shared_runs(
    around: np.ndarray,
    cells: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    is_active: np.ndarray,
    is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_similarity: float,
) -> Iterator[np.ndarray]:
    """Yield, in source order, eligible pairs that share enough n-grams to reach ``min_similarity``.

    Unless the exact match at the seed is a passage by itself, the passage must end in another
    match. Those are looked up in an index, so rows with nothing else in common are never compared.
    """
    width = around.shape[1]
    query_cells = cells[queries]
    min_words = width // 3
    unique_cells = np.unique(query_cells)
    min_shared = min_words * (1 - _END_WORDS * (1 - min_similarity)) - (_END_WORDS - 1)
    index = _build_run_index(
        around[queries], np.searchsorted(unique_cells, query_cells), _OWN_START
    )
    n_hits = 0
    for tile in _iter_chunks(sources, min(_TILE_SIZE, _PLACES // width)):
        if n_hits > 4 * len(index):
            index = index[is_active[queries[index % _PLACES // width]]]
            n_hits = 0
        probes = _build_run_index(
            around[tile], np.searchsorted(unique_cells, cells[tile]), _OTHER_START
        )
        positions, starts, ends = _find_match_starts(index, probes)
        offsets = np.searchsorted(positions, np.arange(len(tile) + 1) * width)
        n_shared = np.diff(lengths_to_offsets(ends - starts)[offsets])
        # Repetitive text has so many hits that comparing it with all its cell's queries is faster.
        lows, highs = (
            np.searchsorted(query_cells, cells[tile], side)
            for side in ("left", "right")
        )
        is_repetitive = n_shared > np.minimum(
            _MANY_HITS * (highs - lows), 4 * _BATCH_HITS
        )
        ends = np.where(is_repetitive[positions // width], starts, ends)
        highs = np.where(is_repetitive, highs, lows)
        sizes = np.where(is_repetitive, highs - lows, n_shared)
        n_hits += sizes.sum()
        for chunk in slice_by_size(sizes, _BATCH_HITS):
            hit_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            probe, entry = ranges(starts[hit_slice], ends[hit_slice])
            query_pos = index[entry] & _PLACES - 1
            source_pos = positions[hit_slice][probe]
            i, j = query_pos // width, source_pos // width
            eligible = np.flatnonzero(is_eligible(queries[i], tile[j]))
            i, j = i[eligible], j[eligible]
            at = query_pos[eligible] - i * width
            other_at = source_pos[eligible] - j * width
            n_at_seed, n_extra = _count_collinear_runs(
                around, queries[i], at, tile[j], other_at
            )
            hit_keys = np.sort((j * _PLACES + i) * _PLACES + np.arange(len(i)))
            pairs = hit_keys // _PLACES
            order = hit_keys & _PLACES - 1
            pair_starts = find_group_offsets(pairs)[:-1]
            n_ngrams = n_at_seed[order[pair_starts]] + np.add.reduceat(
                n_extra[order], pair_starts
            )
            accepted = [pairs[pair_starts[n_ngrams >= min_shared - 1e-3]]]
            for j in chunk.start + np.flatnonzero(is_repetitive[chunk]):
                i = lows[j] + np.flatnonzero(
                    is_eligible(queries[lows[j] : highs[j]], tile[j])
                )
                n_ngrams = _shared_runs_upper_bound(around[queries[i]], around[tile[j]])
                accepted.append(j * _PLACES + i[n_ngrams >= min_shared - 1e-3])
            pairs = np.sort(np.concatenate(accepted))
            yield np.column_stack(
                [queries[pairs & _PLACES - 1], tile[pairs // _PLACES]]
            )


def _build_run_index(around: np.ndarray, cells: np.ndarray, start: int) -> np.ndarray:
    """Build a sorted n-gram index. Each key packs the cell, words, preceding word and position."""
    n_rows, width = around.shape
    n_ngrams = width - _END_WORDS + 1
    min_words = width // 3
    ngrams = around[:, :n_ngrams] | cells[:, None].astype(np.uint32) << 8
    for step in range(1, _END_WORDS):
        ngrams <<= 8
        ngrams |= around[:, step : step + n_ngrams]
    suffixes = np.roll(around, 1, axis=1)[:, :n_ngrams].astype(np.int32)
    # Force a new match at the window edge, and where the seed's match reaches passage length.
    suffixes[:, min_words] = _AT_SEED
    suffixes[:, [0, 2 * min_words - _END_WORDS]] = start
    suffixes *= _PLACES
    suffixes += np.arange(around.size, dtype=np.int32).reshape(n_rows, width)[
        :, :n_ngrams
    ]
    keys = np.multiply(ngrams, _RUN_STEP, dtype=np.int64).ravel()
    keys += suffixes.ravel()
    keys.sort()
    return keys


def _find_match_starts(index: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted probe positions and the index ranges that match each probe.

    An entry matches if it has the same n-gram but a different preceding word.
    """
    ngrams = probes & -_RUN_STEP
    offset = np.searchsorted(index, ngrams[0])
    index = index[offset : np.searchsorted(index, ngrams[-1] | _RUN_STEP - 1, "right")]
    if not len(index):
        return index, index, index
    starts = np.searchsorted(index, ngrams)
    hits = np.flatnonzero(index.take(starts, mode="clip") & -_RUN_STEP == ngrams)
    probes, starts = probes[hits], starts[hits]
    skip_starts = np.searchsorted(index, probes & -_PLACES)
    skip_ends = np.searchsorted(index, probes | _PLACES - 1, "right")
    ends = np.searchsorted(index, probes | _RUN_STEP - 1, "right")
    positions = np.tile(probes & _PLACES - 1, 2)
    starts = np.concatenate([starts, skip_ends])
    ends = np.concatenate([skip_starts, ends])
    nonempty = np.flatnonzero(starts < ends)
    order = nonempty[np.argsort(positions[nonempty])]
    return positions[order], offset + starts[order], offset + ends[order]


def _shared_runs_upper_bound(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return an upper bound on the number of n-grams each row of ``own`` shares with ``other``."""
    has_bigram = np.zeros(1 << 16, bool)
    has_bigram[other[:-1].astype(np.uint16) << 8 | other[1:]] = True
    is_shared = has_bigram.take(own[:, :-1].astype(np.uint16) << 8 | own[:, 1:])
    return (is_shared[:, :-1] & is_shared[:, 1:]).sum(axis=1, dtype=np.int32)


def _count_collinear_runs(
    around: np.ndarray,
    own: np.ndarray,
    at: np.ndarray,
    others: np.ndarray,
    other_at: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return `_count_matching_runs` at the seed, and the collinear count at the given positions.

    Collinear n-grams lie before the seed in both rows, or after the seed's match in both.
    """
    seed_pos = np.full_like(at, around.shape[1] // 3)
    n_at_seed = _count_matching_runs(around, own, seed_pos, others, seed_pos)
    n_ngrams = _count_matching_runs(around, own, at, others, other_at)
    n_before = np.clip(seed_pos - np.maximum(at, other_at), 0, n_ngrams)
    n_after = np.clip(
        np.minimum(at, other_at) + n_ngrams - seed_pos - n_at_seed, 0, n_ngrams
    )
    return n_at_seed, n_before + n_after


def _count_matching_runs(
    around: np.ndarray,
    own: np.ndarray,
    at: np.ndarray,
    others: np.ndarray,
    other_at: np.ndarray,
) -> np.ndarray:
    """Count the consecutive matching n-grams of each row pair, starting at the given positions."""
    width = around.shape[1]
    # Compare eight words at a time as a single uint64.
    blocks = np.ndarray(around.size - 7, "<u8", around, strides=1)
    max_length = width - np.maximum(at, other_at)
    query_pos = own * width + at
    source_pos = others * width + other_at
    n_equal = np.zeros_like(at)
    active = np.arange(len(at))
    while len(active):
        overrun = np.maximum(np.maximum(query_pos, source_pos) + 1 - len(blocks), 0)
        diff = (blocks[query_pos - overrun] ^ blocks[source_pos - overrun]) >> (
            8 * overrun
        ).view(np.uint64)
        low_bits = (diff - np.uint64(1) & ~diff) >> np.uint64(7) & _BYTE_ONES
        n_equal[active] += (low_bits * _BYTE_ONES >> np.uint64(56)).view(np.int64)
        remaining = np.flatnonzero(diff == 0)
        remaining = remaining[
            n_equal[active[remaining]] < max_length[active[remaining]]
        ]
        active = active[remaining]
        query_pos = query_pos[remaining] + 8
        source_pos = source_pos[remaining] + 8
    return np.maximum(np.minimum(n_equal, max_length) - (_END_WORDS - 1), 0)


def _can_align(
    own: np.ndarray, others: np.ndarray, min_similarity: float, score_fn: Callable
) -> np.ndarray:
    """Return whether an alignment through the seed may meet the minimum length and similarity."""
    min_words = own.shape[1] // 3
    cost = int(min_similarity / max(1 - min_similarity, 0.05) + 1e-9)
    own = np.ascontiguousarray(own.T)
    others = np.ascontiguousarray(others.T)
    left = score_fn(own[:min_words][::-1], others[:min_words][::-1], cost)
    right = score_fn(own[min_words:], others[min_words:], cost)
    _cummax_in_place(right[::-1])
    return (left + right[min_words::-1] >= 0).any(axis=0)


def _extension_upper_bounds(
    own: np.ndarray, others: np.ndarray, cost: int
) -> np.ndarray:
    """Return a cheap upper bound on `_score_extensions`, by length of the alignment's longer side.

    The longest common subsequence limits the number of matches, and all other words are edits.
    """
    n_words, n_pairs = own.shape
    own = np.ascontiguousarray(own)
    others = np.ascontiguousarray(others[::-1])
    # Fill the DP table by antidiagonals, since their entries are independent of each other.
    prev2, prev, curr, lcs_lengths = np.zeros(
        (4, n_words + 1, n_pairs), np.min_scalar_type(n_words)
    )
    for diagonal in range(2, 2 * n_words + 1):
        shift = n_words + 1 - diagonal
        start = max(0, -shift)
        end = min(n_words, diagonal - 1)
        is_match = own[start:end] == others[start + shift : end + shift]
        best = curr[start + 1 : end + 1]
        np.add(prev2[start:end], is_match.view(np.uint8), out=best)
        np.maximum(best, prev[start:end], out=best)
        np.maximum(best, prev[start + 1 : end + 1], out=best)
        if diagonal % 2 == 0:
            lcs_lengths[diagonal // 2] = curr[diagonal // 2]
        prev2, prev, curr = prev, curr, prev2
    scores = np.multiply(lcs_lengths, cost + 1, dtype=np.int32)
    scores -= cost * np.arange(n_words + 1, dtype=np.int32)[:, None]
    scores[-1] += n_words
    return scores


def _score_extensions(own: np.ndarray, others: np.ndarray, cost: int) -> np.ndarray:
    """Return, for each length, the best alignment score from the seed to a valid passage end.

    A match scores 1 and an edit subtracts ``cost``. An alignment that reaches the edge of the
    context window gets a bonus equal to the number of input words. Each column is one pair.
    """
    n_words, n_pairs = own.shape
    min_score = -4 * n_words * (cost + 1)
    dtype = np.promote_types(np.min_scalar_type(2 * min_score), np.int16)
    # Stored scores exclude the gap cost of source words, so skipping them is a cumulative maximum.
    gap_costs = (cost * np.arange(n_words + 1)[:, None]).astype(dtype)
    scores, run_lengths = np.zeros((2, n_words + 1, n_pairs), dtype)
    end_scores = np.full_like(scores, min_score)
    end_scores[0], run_lengths[0], edge_scores = 0, _END_WORDS, end_scores[-1].copy()
    for length, word in enumerate(own, 1):
        is_match = (others == word).astype(dtype)
        diagonal_scores = scores[:-1] + is_match * (cost + 1)
        scores -= cost
        np.maximum(scores[1:], diagonal_scores, out=scores[1:])
        _cummax_in_place(scores)
        run_lengths[1:], run_lengths[0] = (run_lengths[:-1] + 1) * is_match, 0
        end_scores[length] = (
            (scores - (gap_costs + min_score)) * (run_lengths >= _END_WORDS)
        ).max(axis=0) + min_score
        edge_scores = np.maximum(edge_scores, scores[-1] - gap_costs[-1])
    end_scores[-1] = np.maximum(edge_scores, (scores - gap_costs).max(axis=0)) + n_words
    return end_scores


def _cummax_in_place(rows: np.ndarray) -> None:
    """Compute the cumulative maximum in place. Recursive halving is faster than ``accumulate``."""
    if len(rows) > 1:
        np.maximum(rows[1::2], rows[:-1:2], out=rows[1::2])
        _cummax_in_place(rows[1::2])
        np.maximum(rows[2::2], rows[1:-1:2], out=rows[2::2])
