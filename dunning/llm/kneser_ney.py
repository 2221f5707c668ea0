"""Interpolated modified Kneser-Ney smoothing of n-gram counts over a small alphabet.

The counts are dense tables, so a model of fixed order has a fixed size whatever
the corpus (Chen and Goodman, "An Empirical Study of Smoothing Techniques for
Language Modeling", 1998).
"""

from __future__ import annotations

import numpy as np


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, by how many n-grams occur once to four times."""
    once, twice, thrice, four = (max(1, int((counts == i).sum())) for i in (1, 2, 3, 4))
    share = once / (once + 2 * twice)
    taken = [0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return np.clip(taken, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])  # some is always left to unseen n-grams


def probabilities(counts: np.ndarray) -> np.ndarray:
    """P(last symbol | those before) for a count table with one axis per place of the n-gram.

    The longest n-grams count occurrences, all shorter ones the different symbols
    seen before them.
    """
    if counts.ndim == 0:
        raise ValueError("counts need at least one axis")
    symbols = counts.shape[-1]
    lower = probabilities((counts > 0).sum(axis=0)) if counts.ndim > 1 else np.full(symbols, 1 / symbols)
    taken = discounts(counts)[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    smoothed = (counts - taken + taken.sum(axis=-1, keepdims=True) * lower) / np.maximum(total, 1)
    return np.where(total > 0, smoothed, lower)
