"""Range queries on an array of numbers: how many are smaller, which is the next at or above.

The tree is stored level by level as counts of one-bits (the "wavelet matrix" of
Claude, Navarro and Ordonez, 2012).  All queries are answered together, one level
of bits at a time.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    def __init__(self, values: np.ndarray, largest: int):
        """``values`` are from 0 to ``largest``."""
        self._levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            count = np.concatenate([[0], np.cumsum(ones)])
            self._levels.append((bit, count, len(values) - count[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values at [start, end) are below ``limit``, which is ``largest`` at most."""
        below = np.zeros(len(start), np.int64)
        for bit, count, zeros in self._levels:
            one = (limit >> bit & 1).astype(bool)
            first, last = count[start], count[end]
            below += np.where(one, end - last - start + first, 0)
            start, end = np.where(one, zeros + first, start - first), np.where(one, zeros + last, end - last)
        return below

    def smallest(self, start: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of the given rank (0 is the least) among those at [start, end)."""
        value = np.zeros(len(start), np.int64)
        for bit, count, zeros in self._levels:
            first, last = count[start], count[end]
            n_zero = end - last - start + first
            one = rank >= n_zero
            rank = np.where(one, rank - n_zero, rank)
            value += np.where(one, 1 << bit, 0)
            start, end = np.where(one, zeros + first, start - first), np.where(one, zeros + last, end - last)
        return value

    def successor(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The least value at [start, end) that is not below ``limit``; -1 if there is none."""
        rank = self.count_below(start, end, limit)
        exists = rank < end - start
        found = np.full(len(start), -1, np.int64)
        found[exists] = self.smallest(start[exists], end[exists], rank[exists])
        return found
