"""A probabilistic suffix tree over 256 symbols, built from n-gram counts and used as one table.

The state of a text at any place is the longest context kept there, at most
``DEPTH`` symbols.  A context is kept if what follows it differs enough from
what follows its parent, the same context without its oldest symbol.  Contexts are
numbers of eight bits a symbol, the newest symbol lowest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS, SYMBOLS, DEPTH = 8, 256, 2
#: A context is kept if its count times its divergence from its parent (in nats) exceeds this.
LEAST_GAIN = 20.0


@dataclass
class SuffixTree:
    state_of: np.ndarray  # for each full context, the number of its longest kept suffix
    log10: np.ndarray  # (state, next symbol)

    def score(self, symbols: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol after the first DEPTH, given those before it."""
        context = np.zeros(len(symbols) - DEPTH, np.uint32)
        for i in range(DEPTH):
            context = (context << np.uint32(BITS)) | symbols[i:len(symbols) - DEPTH + i]
        return self.log10[self.state_of[context], symbols[DEPTH:]]


def grow(counts: dict[int, tuple[np.ndarray, np.ndarray]], least_gain: float = LEAST_GAIN) -> SuffixTree:
    """Build the tree from {length: (contexts, counts of next symbols by row)}; length 0 has one row.

    Distributions are smoothed towards the parent's, the more so the more kinds of
    symbols follow a context.
    """
    root = counts[0][1].reshape(-1, SYMBOLS).sum(axis=0)
    rows = [((root + 1) / (root.sum() + SYMBOLS))[None, :]]
    state_of, made = np.zeros(1, np.int64), 1
    for length in range(1, DEPTH + 1):
        state_of = np.tile(state_of, SYMBOLS)  # the oldest symbol is the highest: the parent's number repeats
        contexts, following = counts.get(length, (np.empty(0, np.int64), np.empty((0, SYMBOLS))))
        parents = np.concatenate(rows)[state_of[contexts]]
        total, kinds = following.sum(axis=1, keepdims=True), (following > 0).sum(axis=1, keepdims=True)
        smooth = (following + kinds * parents) / np.maximum(total + kinds, 1)
        gain = (total * smooth * np.log(np.maximum(smooth, 1e-300) / parents)).sum(axis=1)
        keep = gain > least_gain
        rows.append(smooth[keep])
        state_of[contexts[keep]] = made + np.arange(keep.sum())
        made += int(keep.sum())
    return SuffixTree(state_of.astype(np.int32), np.log10(np.concatenate(rows)).astype(np.float32))
