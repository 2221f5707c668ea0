"""Words, word hashes and shingle sets of whole texts, for numpy work inside tasks.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, newline, vertical tab, form feed, carriage return).  On UTF-8 bytes
that is ``bytes.split()``, and ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: well-spread 64-bit numbers from any others."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit number for each run of ``width`` consecutive hashes, in order; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mix(total * GOLDEN + hashes[i:i + n])
    return total


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a lower-cased text, sorted.

    A text with fewer words is one shingle of all its words; without words the set is empty.
    """
    hashes = word_hashes((text or b"").lower().split())
    return np.unique(windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes
