"""SuperMinHash signatures: correlated permutation ranks with early stopping.

Every element owns a random permutation of the signature's places and throws
the value ``round + fraction`` at the place its permutation names in each round.
A place keeps the least value thrown at it.  Once all places hold a value from
an earlier round, no later round can lower any of them, so the rounds stop.
Two sets agree in a place with a probability equal to their Jaccard similarity;
because one element cannot hit a place twice, the estimate varies less than
that of independent hash functions.
"""

from __future__ import annotations

import numpy as np

from dunning.llm.shingles import GOLDEN, mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
LOW_32 = np.uint64(0xFFFFFFFF)
CHUNK = 2048


def signature(elements: np.ndarray, places: int) -> np.ndarray:
    """The signature of a set of 64-bit elements: ``places`` numbers, round in the upper half."""
    least = np.full(places, EMPTY, np.uint64)
    for start in range(0, len(elements), CHUNK):
        chunk = elements[start:start + CHUNK]
        rows, order = np.arange(len(chunk)), None
        for step in range(places):
            if int(least.max()) >> 32 < step:
                break
            drawn = mix(chunk + np.uint64((step + 1) * int(GOLDEN) & 0xFFFFFFFFFFFFFFFF))
            picked = step + (((drawn & LOW_32) * np.uint64(places - step)) >> np.uint64(32)).astype(np.int64)
            if step == 0:
                place = picked
            else:
                if order is None:  # the permutations after their first swap
                    order = np.tile(np.arange(places, dtype=np.int32), (len(chunk), 1))
                    order[rows, first] = 0
                    order[rows, 0] = first
                place = order[rows, picked]
                order[rows, picked] = order[:, step]
            first = picked if step == 0 else first
            np.minimum.at(least, place, (np.uint64(step) << np.uint64(32)) | (drawn >> np.uint64(32)))
    return least


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` consecutive places; the band's number is part of it."""
    bands = values.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * GOLDEN
    for i in range(rows):
        keys = mix(keys + bands[:, i])
    return keys
