"""Static binary-fuse filters over 64-bit keys, built and probed with numpy.

A filter answers "maybe present" for each of its keys and for about one in
65,000 others, in some 2.3 bytes a key (Graf and Lemire, "Binary Fuse Filters:
Fast and Smaller Than Xor Filters", 2022).  It cannot be changed once built,
which suits immutable snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dunning.llm.shingles import mix


@dataclass
class BinaryFuseFilter:
    seed: int
    segment: int
    segments: int
    fingerprints: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three places (columns) and the fingerprint of each key."""
        hashed = mix(keys + np.uint64(self.seed))
        mask = np.uint64(self.segment - 1)
        first = ((hashed >> np.uint64(32)) * np.uint64(self.segment * self.segments)) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ ((hashed >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * self.segment)) ^ (hashed & mask)
        return np.stack([first, second, third], axis=1).astype(np.int64), mix(hashed).astype(np.uint16)

    def __contains__(self, key: int) -> bool:
        return bool(self.may_contain(np.array([key], np.uint64))[0])

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.fingerprints[places], axis=1) == prints


def build(keys: np.ndarray) -> BinaryFuseFilter:
    """A filter of the distinct ``keys``: peel keys that own a place alone, then set places in reverse."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1, 1000):
        made = BinaryFuseFilter(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint16))
        places, prints = made._places(keys)
        layers = _peel(places, len(made.fingerprints))
        if layers is not None:
            for own, at in reversed(layers):
                others = np.bitwise_xor.reduce(made.fingerprints[places[own]], axis=1) ^ made.fingerprints[at]
                made.fingerprints[at] = prints[own] ^ others
            return made
        segments += seed % 4 == 0  # rarely needed: more room after repeated failures
    raise RuntimeError(f"no filter found for {len(keys)} keys")


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (key, place it owns alone), or None if keys remain that share all their places."""
    count = np.bincount(places.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # the XOR of the numbers of the keys at each place
    np.bitwise_xor.at(owner, places.ravel(), np.repeat(np.arange(len(places)), 3))
    layers, left = [], len(places)
    while left:
        at = np.flatnonzero(count == 1)
        if not len(at):
            return None
        own, first = np.unique(owner[at], return_index=True)
        layers.append((own, at[first]))
        left -= len(own)
        np.subtract.at(count, places[own].ravel(), 1)
        np.bitwise_xor.at(owner, places[own].ravel(), np.repeat(own, 3))
    return layers
