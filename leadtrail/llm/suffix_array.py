"""A suffix array over integer symbols, with vectorised binary search."""

from __future__ import annotations

import numpy as np

# Terminates every text and matches nothing, not even itself, so matches cannot span texts.
SENTINEL = -1


class SuffixArray:
    """The sorted suffixes of ``symbols``, each compared up to its first :data:`SENTINEL`.

    ``order`` holds their start offsets. Suffixes that begin with a sentinel are empty and omitted.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols
        self.order = self._sort(symbols)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow ranges sharing ``depth`` symbols to suffixes that continue with ``targets``."""
        low = self._bisect(low, high, depth, targets)
        return low, self._bisect(low, high, depth, targets + 1)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._symbols[self.order[middle] + depth] < targets[active]
            low[active] = np.where(is_less, middle + 1, low[active])
            high[active] = np.where(is_less, high[active], middle)
            active = active[low[active] < high[active]]
        return low

    @staticmethod
    def _sort(symbols: np.ndarray) -> np.ndarray:
        """Sort by prefix doubling, re-sorting only the tied suffixes (Larsson and Sadakane)."""
        size = len(symbols)
        ranks = np.where(symbols == SENTINEL, np.arange(size) - size, symbols)
        order = np.flatnonzero(symbols != SENTINEL)
        tied, prefix_len = np.arange(len(order)), 1
        while len(tied):
            suffixes = order[tied]
            keys = (ranks[suffixes] << 32) + ranks[suffixes + prefix_len]
            key_order = np.argsort(keys)
            suffixes = suffixes[key_order]
            keys = keys[key_order]
            is_first = np.append(True, keys[1:] != keys[:-1])
            order[tied] = suffixes
            ranks[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
            tied = tied[~(is_first & np.append(is_first[1:], True))]
            prefix_len = 2 * prefix_len
        return order
