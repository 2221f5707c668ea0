"""Find many byte strings in a text at once, after Wu and Manber ("A Fast Algorithm for Multi-Pattern Searching", 1994).

Only the first ``m`` bytes of every string matter for the search, ``m`` being the
length of the shortest.  A table tells for each block of bytes how far the search
may jump ahead because no string has that block further left.  Where it may not
jump, the block ends the head of some strings; their bucket is compared in full.
A text is searched in many lanes at once, each jumping at its own pace.
"""

from __future__ import annotations

import numpy as np

from dunning.llm.shingles import GOLDEN
from dunning.llm.suffix_buckets import packed

BLOCK = 8
LANE = 1024


class StringSearch:
    """The tables for one set of distinct, non-empty byte strings without zero bytes."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self._starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self._strings = packed(np.frombuffer(b"".join(strings), np.uint8))
        head = int(self.lengths.min())
        block = min(BLOCK, head)
        self._head, self._unused = head - block, np.uint64(8 * (BLOCK - block))
        bits = min(25, 3 + (len(strings) * (self._head + 1)).bit_length())
        self._hash_shift = np.uint64(64 - bits)
        self._jump = np.full(1 << bits, min(self._head + 1, 255), np.uint8)
        for place in range(self._head + 1):  # later places allow shorter jumps and overwrite earlier ones
            self._jump[self._slot(self._strings[self._starts + place] >> self._unused)] = min(self._head - place, 255)
        last = self._strings[self._starts + self._head] >> self._unused
        self._bucket = np.argsort(last, kind="stable")
        self._keys = last[self._bucket]

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * GOLDEN) >> self._hash_shift

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, string number) of every occurrence; ``text`` is what :func:`packed` gives for the bytes."""
        at = np.arange(self._head, len(text), LANE)
        ends = np.minimum(at + LANE, len(text))
        stops = [at[:0]]
        while len(at):
            jump = self._jump[self._slot(text[at] >> self._unused)]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < ends
            at, ends = at[inside], ends[inside]
        at = np.concatenate(stops)
        blocks = text[at] >> self._unused
        first, end = np.searchsorted(self._keys, blocks), np.searchsorted(self._keys, blocks, "right")
        places, numbers = [at[:0]], [at[:0]]
        while True:  # the next string of every bucket
            filled = first < end
            if not filled.any():
                return np.concatenate(places), np.concatenate(numbers)
            at, first, end = at[filled], first[filled], end[filled]
            number = self._bucket[first]
            same = self._equal(text, at - self._head, number)
            places.append(at[same] - self._head)
            numbers.append(number[same])
            first = first + 1

    def _equal(self, text: np.ndarray, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Whether each string lies at its place, eight bytes at a time."""
        same = np.ones(len(places), bool)
        left, done = np.arange(len(places)), 0
        while len(left):
            rest = self.lengths[numbers[left]] - done
            beyond = places[left] + done >= len(text)
            own = text[np.minimum(places[left] + done, len(text) - 1)]
            differ = (own ^ self._strings[self._starts[numbers[left]] + done]) >> (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
            same[left[(differ != 0) | beyond]] = False
            left = left[same[left] & (rest > 8)]
            done += 8
        return same
