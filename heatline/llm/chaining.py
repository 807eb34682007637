"""Chain the seeds shared by two documents into aligned passages.

A match means that the ``length`` words starting at ``at`` in a document equal those starting at
``source_at`` in its source. A chain is a colinear sequence of matches, with positions increasing in
both documents (Abouelhoda and Ohlebusch, Journal of Discrete Algorithms 2005).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Chaining penalty per word skipped in either document, and alignment penalty per edit.
GAP_COST = 0.05
EDIT_COST = 2
# Number of context words to align on each side of a chain.
MARGIN = 64


class Match(NamedTuple):
    """An exact match of consecutive words between a document and its source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        """Exclusive end position in the document."""
        return self.at + self.length

    @property
    def source_end(self) -> int:
        """Exclusive end position in the source."""
        return self.source_at + self.length


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, index) entries."""

    EMPTY = (-math.inf, -1)

    def __init__(self, n_slots: int):
        self.nodes = [self.EMPTY] * (n_slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        """Update the zero-based ``slot`` to the maximum of its current value and ``entry``."""
        node = slot + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], entry)
            node += node & -node

    def best(self, n_slots: int) -> tuple[float, int]:
        """Return the maximum entry in the first ``n_slots`` slots."""
        max_entry, node = self.EMPTY, n_slots
        while node:
            max_entry = max(max_entry, self.nodes[node])
            node -= node & -node
        return max_entry


def merge_seeds(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal and return sorted matches."""
    runs: list[list[int]] = []
    for diagonal, pos, length in sorted(
        (source_pos - pos, pos, n) for pos, source_pos, n in seeds
    ):
        if runs and runs[-1][0] == diagonal and pos <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], pos + length)
        else:
            runs.append([diagonal, pos, pos + length])
    return sorted(Match(pos, pos + diagonal, end - pos) for diagonal, pos, end in runs)


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index of the best chain ending at each sorted match.

    The gap cost separates into one term per endpoint. The best predecessor is therefore a prefix
    maximum, indexed by source end position, over the matches that have ended in the document.
    """
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while pending and (candidate := matches[pending[-1]]).end <= match.at:
            index = pending.pop()
            priority = scores[index] + GAP_COST * (candidate.end + candidate.source_end)
            tree.offer(
                bisect_left(source_ends, candidate.source_end), (priority, index)
            )
        priority, index = tree.best(bisect_right(source_ends, match.source_at))
        prefix_score = priority - GAP_COST * (match.at + match.source_at)
        scores.append(match.length + max(0.0, prefix_score))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Group sorted matches into chains, best first, splitting at gaps over ``max_gap`` words."""
    scores, predecessors = score_chains(matches)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        reversed_chain = []
        while index in unused:
            unused.remove(index)
            reversed_chain.append(matches[index])
            index = predecessors[index]
        if reversed_chain:
            chain = reversed_chain[::-1]
            splits = [
                i for i, gap in enumerate(_count_gap_edits(chain), 1) if gap > max_gap
            ]
            yield from (
                chain[start:end] for start, end in pairwise([0, *splits, len(chain)])
            )


def align_chain(
    chain: Sequence[Match], words: list[int], source_words: list[int]
) -> list[Match]:
    """Extend the chain's matches in both directions and add matches from the remaining gaps."""
    matches = list(chain)
    first = Match(0, 0, 0)
    last = Match(len(words), len(source_words), 0)
    for left, right in pairwise([first, *chain, last]):
        gap, source_gap = (
            words[left.end : right.at],
            source_words[left.source_end : right.source_at],
        )
        prefix_len = 0 if left is first else _common_prefix_length(gap, source_gap)
        gap, source_gap = gap[prefix_len:], source_gap[prefix_len:]
        suffix_len = (
            0 if right is last else _common_prefix_length(gap[::-1], source_gap[::-1])
        )
        gap, source_gap = (
            gap[: len(gap) - suffix_len],
            source_gap[: len(source_gap) - suffix_len],
        )
        matches += [(left.end, left.source_end, prefix_len)]
        matches += [(right.at - suffix_len, right.source_at - suffix_len, suffix_len)]
        if gap and source_gap:
            pos, source_pos = left.end + prefix_len, left.source_end + prefix_len
            matches += [
                (pos + i, source_pos + j, n)
                for i, j, n in find_matching_blocks(gap, source_gap)
            ]
    return merge_seeds(match for match in matches if match[2])


def find_matching_blocks(
    words: list[int], source_words: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the longest match, then repeat on each side, like `difflib` without junk heuristics.

    Each word is encoded as a character because substring search stays fast on repetitive text.
    """
    char_by_word = {
        word: chr(code_point) for code_point, word in enumerate(set(words), 1)
    }
    text, source_text = (
        "".join([char_by_word.get(w, "\0") for w in seq])
        for seq in (words, source_words)
    )
    pending = [(0, len(text), 0, len(source_text), len(text))]
    while pending:
        start, end, source_start, source_end, max_length = pending.pop()
        source_slice = source_text[source_start:source_end]
        pos = start
        best_pos = start
        n = 0
        while pos + n < end and n < max_length:
            if text[pos : pos + n + 1] in source_slice:
                best_pos, n = pos, n + 1
            else:
                pos += 1
        if n:
            source_pos = source_start + source_slice.index(
                text[best_pos : best_pos + n]
            )
            yield best_pos, source_pos, n
            pending.append((start, best_pos, source_start, source_pos, n - 1))
            pending.append((best_pos + n, end, source_pos + n, source_end, n))


def similarity(matches: Sequence[Match]) -> float:
    """Return the fraction of alignment columns whose words match."""
    n_equal = sum(match.length for match in matches)
    return n_equal / (n_equal + sum(_count_gap_edits(matches)))


def guaranteed_match_length(min_words: int, min_similarity: float) -> int:
    """Return the exact-match length every passage must contain, even with evenly spaced edits."""
    n_equal = min_words * min_similarity
    return max(1, math.ceil(n_equal / (min_words - n_equal + 1) - 1e-9))


def passages(
    matches: list[Match], min_words: int, min_similarity: float
) -> Iterator[list[Match]]:
    """Yield the alignment segments that meet the length and similarity thresholds, best first.

    A segment ends where the edit penalty outweighs the gain from further matches. If it is still
    below ``min_similarity``, it is split at its largest gap, so a long exact match is never dropped
    because of poorly matching neighbours.
    """
    pending = [matches]
    while pending:
        segment = pending.pop()
        if not segment or segment[-1].end - segment[0].at < min_words:
            continue
        gaps = _count_gap_edits(segment)
        start, end = _find_best_segment(segment, gaps)
        if end - start < len(segment):
            pending += [segment[:start], segment[end:], segment[start:end]]
        elif similarity(segment) >= min_similarity:
            yield segment
        else:
            split = gaps.index(max(gaps)) + 1
            pending += [segment[split:], segment[:split]]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    """Return the length of the longest common prefix."""
    mismatches = (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _count_gap_edits(matches: Sequence[Match]) -> list[int]:
    """Count the edits between each pair of consecutive matches."""
    return [max(b.at - a.end, b.source_at - a.source_end) for a, b in pairwise(matches)]


def _find_best_segment(matches: Sequence[Match], gaps: list[int]) -> tuple[int, int]:
    """Return the bounds of the slice that maximises matched words minus edit penalties."""
    best, score, start = (0, 0, 0), 0, 0
    for index, (match, gap) in enumerate(zip(matches, [0, *gaps])):
        score -= EDIT_COST * gap
        if score <= 0:
            score, start = 0, index
        score += match.length
        if score > best[0]:
            best = score, start, index + 1
    return best[1:]
