"""Collinear chaining of seed matches and chain-guided alignment of two word sequences.

An anchor ``(x, y)`` is a seed match starting at word ``x`` of one sequence and ``y`` of the other.
"""

from __future__ import annotations

import bisect
import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Anchor = tuple[int, int]


class Alignment(NamedTuple):
    """Aligned half-open ranges of two sequences and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """Sequence identity: one minus the edit count divided by the longer range's length."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start, 1
        )


class _MaxFenwickTree:
    """A Fenwick tree with increase-only point updates and exclusive prefix-maximum queries."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def raise_to(self, position: int, value: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def before(self, position: int) -> tuple[float, int]:
        best = self._nodes[0]
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def score_chains(anchors: Sequence[Anchor], gain: int) -> tuple[list[int], list[int]]:
    """Return the best chain score ending at each anchor, and its predecessor index or -1.

    Anchors must be sorted by ``x`` ascending, then ``y`` descending. A chain is strictly increasing
    in both. It scores ``gain`` per anchor, with a gap penalty of 1 per word between anchors in
    either sequence. The penalty is separable per anchor, so finding the best predecessor is a
    prefix-maximum query over ``y``.
    """
    y_values = sorted({y for _, y in anchors})
    tree = _MaxFenwickTree(len(y_values))
    scores, predecessors = [], []
    for idx, (x, y) in enumerate(anchors):
        y_rank = bisect.bisect_left(y_values, y)
        prefix_max, predecessor = tree.before(y_rank)
        prefix_score = max(prefix_max - x - y, 0)
        scores.append(gain + prefix_score)
        predecessors.append(predecessor if prefix_score else -1)
        tree.raise_to(y_rank, (scores[-1] + x + y, idx))
    return scores, predecessors


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition the anchors into chains with gaps of at most ``max_gap`` words, best first."""
    pairs = itertools.pairwise(anchors)
    if anchors and all(
        0 < c - a <= max_gap and 0 < d - b <= max_gap for (a, b), (c, d) in pairs
    ):
        yield list(anchors)
        return
    scores, predecessors = score_chains(anchors, gain=2 * max_gap + 1)
    unused = set(range(len(anchors)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while idx in unused:
            x, y = anchors[idx]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) > max_gap:
                break
            chain.append((x, y))
            unused.remove(idx)
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list[int],
    source: list[int],
    chain: list[Anchor],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the alignments along ``chain`` that meet ``min_words`` and ``min_identity``.

    Gaps between anchors are aligned by edit distance, and both ends are extended while the score
    improves. If a chain misses the thresholds, or a single gap exceeds the edit budget of a
    minimum-length passage, the chain is split at its most costly gap and retried.
    """
    max_edits = round(min_words * (1 - min_identity))
    costs = [
        edit_distance(words[x:next_x], source[y:next_y], max_edits)
        for (x, y), (next_x, next_y) in itertools.pairwise(chain)
    ]
    split_points = [i + 1 for i, cost in enumerate(costs) if cost > max_edits]
    segments = list(itertools.pairwise([0, *split_points, len(chain)]))
    while segments:
        first, stop = segments.pop()
        (x, y), (last_x, last_y), gap_costs = (
            chain[first],
            chain[stop - 1],
            costs[first : stop - 1],
        )
        left = _extend_alignment(
            words[:x][::-1], source[:y][::-1], min_identity, max_edits
        )
        right = _extend_alignment(
            words[last_x:], source[last_y:], min_identity, max_edits
        )
        edits = left[2] + sum(gap_costs) + right[2]
        alignment = Alignment(
            x - left[0], last_x + right[0], y - left[1], last_y + right[1], edits
        )
        if (
            alignment.end - alignment.start >= min_words
            and alignment.identity >= min_identity
        ):
            yield alignment
        elif any(gap_costs):
            split = first + gap_costs.index(max(gap_costs)) + 1
            segments += [(first, split), (split, stop)]


def edit_distance(a: list[int], b: list[int], limit: int) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``, capped at ``limit + 1``."""
    if a == b:
        return 0
    for edits, wavefront in zip(range(limit + 1), _wavefronts(a, b)):
        if wavefront.get(len(b) - len(a)) == len(a):
            return edits
    return limit + 1


def _extend_alignment(
    a: list[int], b: list[int], min_identity: float, lookahead_edits: int
) -> tuple[int, int, int]:
    """Return the two lengths and the edit count of the best prefix alignment of ``a`` and ``b``.

    Each edit must be offset by enough matching words to maintain ``min_identity``. The search
    stops after ``lookahead_edits`` edits without a score improvement.
    """
    mismatches = itertools.compress(itertools.count(), map(operator.ne, a, b))
    prefix_len = next(mismatches, min(len(a), len(b)))
    if min_identity < 1 and not _may_earn_edits(
        a[prefix_len:], b[prefix_len:], min_identity, lookahead_edits
    ):
        return prefix_len, prefix_len, 0
    best, best_score = (0, 0, 0), -1.0
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        for diagonal, offset in wavefront.items():
            score = min(offset, offset + diagonal) * (1 - min_identity) - edits
            if score > best_score + 1e-9:
                best = (offset, offset + diagonal, edits)
                best_score = score
        if edits - best[2] >= lookahead_edits or best[0] == len(a) or best[1] == len(b):
            break
    return best


def _may_earn_edits(
    a: list[int], b: list[int], min_identity: float, lookahead_edits: int
) -> bool:
    """Check for a shared n-gram long enough to offset an edit, within ``lookahead_edits`` edits."""
    ngram_size = int(1 / (1 - min_identity) + 1e-12)
    shifts = range(min(ngram_size, len(a) + 1))
    end = ngram_size * (lookahead_edits + 1)
    ngrams = set(zip(*[a[shift:end] for shift in shifts]))
    return not ngrams.isdisjoint(zip(*[b[shift:end] for shift in shifts]))


def _wavefronts(a: list[int], b: list[int]) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in ``a`` after 0, 1, 2, ... edits (Ukkonen, 1985)."""
    a_size, b_size = len(a), len(b)
    # The sentinels never match, so the innermost loop needs no bounds check.
    a_padded = [*a, object()]
    b_padded = [*b, object()]
    wavefront = {0: 0}
    while True:
        for diagonal, offset in wavefront.items():
            while a_padded[offset] == b_padded[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        previous, wavefront = wavefront, dict(wavefront)
        for diagonal, offset in previous.items():
            if offset < a_size and wavefront.get(diagonal - 1, -1) <= offset:
                wavefront[diagonal - 1] = offset + 1
            if offset + diagonal < b_size:
                if wavefront[diagonal] <= offset < a_size:
                    wavefront[diagonal] = offset + 1
                if wavefront.get(diagonal + 1, -1) < offset:
                    wavefront[diagonal + 1] = offset
