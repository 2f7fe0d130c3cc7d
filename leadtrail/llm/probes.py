"""Select probes from a text so that every source of a repeated passage contains at least one.

A *piece* is a word unigram or bigram. One edit affects at most one of a set of non-overlapping
pieces. By the pigeonhole principle, if a window has more such *probes* than allowed edits, every
text that repeats the window contains one. This holds for any selection, so the rarest are used.

Pieces are selected by *slot*. Slot ``2n`` holds the bigram of words ``2n`` and ``2n + 1``. Slot
``2n + 1`` holds both unigrams, which takes one additional edit to invalidate.

A slot is *novel* if none of its pieces occurs in an earlier text. A window with more novel slots
than allowed edits cannot be a duplicate, so its other pieces are pruned before ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadtrail.llm.ragged import lengths_to_offsets, concat_ranges
from leadtrail.llm.words import combine

NO_SLOT = -1

_WINDOW_BATCH_SIZE = 4096


def pieces_near(
    packed: bytes, families: Sequence[int], places: Sequence[int], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the family-scoped hash and the slot of each piece within ``radius`` of ``places``.

    ``places`` must be ascending within each family. Bigrams at odd positions get ``NO_SLOT``.
    """
    words = np.frombuffer(packed, np.int32)
    families = np.array(families)
    places = np.array(places)
    ends = (places + radius + 1).clip(max=len(words))
    prev_ends = np.append(0, np.where(families[1:] == families[:-1], ends[:-1], 0))
    starts = np.maximum(places - radius, prev_ends)
    positions = concat_ranges(starts, ends - starts).astype(np.int32)
    unigrams = combine(np.repeat(families, ends - starts), words[positions])
    has_next = positions < len(words) - 1
    bigrams = combine(unigrams[has_next], words[positions[has_next] + 1])
    slots = np.append(
        positions | 1, np.where(positions % 2, NO_SLOT, positions)[has_next]
    )
    return np.append(unigrams, bigrams).astype(np.int64), slots


def pieces_to_rank(
    packed: bytes,
    families: Sequence[int],
    places: Sequence[int],
    new: Sequence[int],
    radius: int,
    window_edits: Mapping[int, int],
) -> list[tuple[int, list[int]]]:
    """Return the distinct candidate pieces for :func:`rarest_probes`, each with its slots.

    ``new`` lists the pieces that first occur in this text. Other pieces are returned only if they
    are in a window with too few novel slots to prune, which does not change the selected probes.
    """
    (pieces, slots), size = (
        pieces_near(packed, families, places, radius),
        len(packed) // 4,
    )
    is_candidate = (slots != NO_SLOT) & ~np.isin(pieces, np.array(new, np.int64))
    if all(max_edits < length - 1 for length, max_edits in window_edits.items()):
        novel_cumsum = lengths_to_offsets(
            np.bincount(slots[is_candidate], minlength=size + 1) == 0
        )
        coverage_deltas = np.zeros(size + 1, np.int64)
        places = np.sort(places)
        for length, max_edits in window_edits.items():
            starts = _window_starts(places, size, length)
            starts = starts[
                novel_cumsum[starts + length - 1] - novel_cumsum[starts] <= max_edits
            ]
            coverage_deltas[starts] += 1
            coverage_deltas[starts + length - 1] -= 1
        is_candidate &= np.cumsum(coverage_deltas)[slots] > 0
    slots_by_piece: dict[int, list[int]] = {}
    for piece, slot in zip(pieces[is_candidate].tolist(), slots[is_candidate].tolist()):
        slots_by_piece.setdefault(piece, []).append(slot)
    return list(slots_by_piece.items())


def rarest_probes(
    pieces: Sequence[int],
    slots: Sequence[int],
    counts: Sequence[int],
    places: Sequence[int],
    size: int,
    window_edits: Mapping[int, int],
) -> np.ndarray:
    """Select the rarest ``pieces`` for each window touching ``places`` in a text of ``size`` words.

    ``counts`` holds each piece's document frequency. Pieces that occur in no source are omitted:
    they count as probes but need no lookup. ``window_edits`` maps window length to allowed edits.
    """
    order = np.argsort(np.bincount(slots, counts, size + 1), kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    places = np.sort(places)
    is_selected = np.zeros(size + 1, bool)
    for length, max_edits in window_edits.items():
        if max_edits >= length - 1:
            return np.unique(pieces)
        starts = _window_starts(places, size, length)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            # Exclude the last slot, whose piece may extend past the end of the window.
            windows = sliding_window_view(ranks, length - 1)[
                starts[batch_start:][:_WINDOW_BATCH_SIZE]
            ]
            is_selected[order[np.partition(windows, max_edits)[:, : max_edits + 1]]] = (
                True
            )
    return np.unique(np.array(pieces)[is_selected[slots]])


def _window_starts(places: np.ndarray, size: int, length: int) -> np.ndarray:
    """Return the starts of the ``length``-word windows that touch any of the sorted ``places``."""
    starts = np.arange(size - length + 1)
    return starts[
        places.searchsorted(starts) < places.searchsorted(starts + length, "right")
    ]
