"""Find stretches of a text that repeat one passage over and over, and shorten each to its first copy.

A run is a stretch of words with smallest period ``p`` and at least three periods
long that cannot be extended.  It is found by internal pattern matching (after
Kociumaka, Radoszewski, Rytter and Walen, 2015):

1. Suffixes of words are sorted by buckets of 8, 16, 32, ... words, each depth
   from the last one, as long as some share a bucket.
2. For every depth ``d``, the text is cut into blocks of ``d`` words.  A run of a
   period from ``d`` to ``2d - 1`` holds a whole block that occurs again one period
   later.  A wavelet tree over the sorted suffixes gives a block's next
   occurrences in that window; blocks of 8 words also find the periods up to 8.
3. Occurrences that overlap by half or more form a progression: the block is
   itself periodic, within two shorter stretches.  The distances between the ends
   of these are then the candidates.
4. Each candidate is extended word by word in both directions.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.shingles import mix, windows, word_hashes
from dunning.llm.wavelet_tree import WaveletTree

LEAST_WORDS, LEAST_PERIODS = 24, 3
LEAST_BLOCK = LEAST_WORDS // LEAST_PERIODS
#: Bytes of text sorted together; a longer text is sorted alone.
TEXT_BYTES = 4 << 20


class Stretches:
    """The longest stretches of given periods in an array of words, each measured once."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self.known: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def around(self, place: int, period: int) -> tuple[int, int]:
        """[start, end) of the longest stretch around ``place`` whose words ``period`` apart are identical."""
        known = self.known[period]
        i = bisect(known, (place, len(self._words))) - 1
        if i >= 0 and place + period < known[i][1]:
            return known[i]
        words, last = self._words, len(self._words) - period
        end, step = place, 64
        while end < last:
            differ = np.flatnonzero(words[end:min(end + step, last)] != words[end + period:min(end + step, last) + period])
            if len(differ):
                end += int(differ[0])
                break
            end, step = min(end + step, last), 2 * step
        start, step = place, 64
        while start > 0:
            low = max(0, start - step)
            differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
            if len(differ):
                start = low + int(differ[-1]) + 1
                break
            start, step = low, 2 * step
        insort(known, (start, end + period))
        return start, end + period


def _sorted_suffixes(words: np.ndarray, deepest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Places whose next 8 words occur again, as sorted suffixes; and for each depth (depth, blocks, start, end).

    ``start`` and ``end`` bound the suffixes that begin with the words of the block.
    """
    runs = windows(words, LEAST_BLOCK)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    suffixes, names = order[again], runs[order[again]]
    bucket = np.arange(len(words)) + len(suffixes)  # a name for each place; those of sorted suffixes are where their bucket starts
    new = np.concatenate([[True], names[1:] != names[:-1]])
    open_, starts = np.arange(len(suffixes)), np.flatnonzero(new)
    depth, levels = LEAST_BLOCK, []
    while len(open_):
        sizes = np.diff(np.concatenate([np.flatnonzero(new), [len(open_)]]))
        own = np.repeat(starts, sizes)
        bucket[suffixes[open_]] = own
        size = np.repeat(sizes, sizes)
        whole = suffixes[open_] % depth == 0
        shared = size > 1
        asked = whole & shared
        levels.append((depth, suffixes[open_][asked], own[asked], (own + size)[asked]))
        if 2 * depth > deepest:
            break
        open_ = open_[shared]
        places = suffixes[open_]
        ahead = bucket[np.minimum(places + depth, len(words) - 1)]
        key = (bucket[places] << 32) | np.where(places + depth < len(words), ahead, len(suffixes) + len(words))
        order = np.argsort(key, kind="stable")
        suffixes[open_], key = places[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
        starts = open_[new]
        depth *= 2
    return suffixes, levels


def periodic_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of an array of word hashes, by start and period.

    ``longest`` bounds the number of words that a run can have.
    """
    if len(words) < LEAST_WORDS:
        return []
    suffixes, levels = _sorted_suffixes(words, (longest or len(words)) // LEAST_PERIODS)
    if not len(suffixes):
        return []
    tree = WaveletTree(suffixes, len(words))
    stretches = Stretches(words)
    runs = {}

    def extend(place: int, period: int) -> None:
        start, end = stretches.around(place, period)
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs[start, end] = min(period, runs.get((start, end), period))

    for depth, blocks, first, last in levels:
        if depth == LEAST_BLOCK:  # periods up to the block's length: its very next occurrence
            following = tree.successor(first, last, np.minimum(blocks + 1, len(words)))
            near = (following >= 0) & (following <= blocks + depth)
            for place, period in zip(blocks[near].tolist(), (following - blocks)[near].tolist()):
                extend(place, period)
        following = tree.successor(first, last, np.minimum(blocks + depth, len(words)))
        near = (following >= 0) & (following < blocks + 2 * depth)
        blocks, first, last, following = blocks[near], first[near], last[near], following[near]
        second = tree.successor(first, last, np.minimum(following + 1, len(words)))
        for place, one, two in zip(blocks.tolist(), following.tolist(), second.tolist()):
            extend(place, one - place)
            if 0 <= two < place + 2 * depth:
                extend(place, two - place)
                if 2 * (two - one) <= depth:
                    own, other = stretches.around(place, two - one), stretches.around(one, two - one)
                    for period in {other[0] - own[0], other[1] - own[1]}:
                        if 0 < period and place + period < len(words) and words[place] == words[place + period]:
                            extend(place, period)
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _shortened(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """(runs, text with every run cut to its first period) of each text."""
    words = [text.split() for text in texts]
    bounds = np.cumsum([0, *map(len, words)])
    hashes = word_hashes(list(chain.from_iterable(words)))
    # words of different texts never match
    hashes ^= np.repeat(mix(np.arange(1, len(texts) + 1, dtype=np.uint64)), np.diff(bounds))
    own_runs = defaultdict(list)
    for start, length, period in periodic_runs(hashes, max(map(len, words))):
        i = int(np.searchsorted(bounds, start, "right")) - 1
        own_runs[i].append((start - int(bounds[i]), length, period))
    for i, own in enumerate(words):
        if i in own_runs:
            kept = np.ones(len(own), bool)
            for start, length, period in own_runs[i]:
                kept[start + period:start + length] = False
            own = [own[j] for j in np.flatnonzero(kept)]
        yield own_runs.get(i, []), b" ".join(own)


def without_periodic_runs(documents: DataFrame) -> DataFrame:
    """Each document with its periodic runs of words, and its text with each run cut to its first period.

    Returns one row per input row: doc_id, n_runs; start, length, period and
    exponent_milli (1,000 * length / period, rounded down) of the run with most
    periods, null without runs; runs, by start and period; and collapsed, the words
    left with single spaces between them.  Words are separated by ASCII white space.
    Null and empty texts have no words and no runs.
    """

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            group = np.cumsum([len(t) for t in texts]) // TEXT_BYTES
            rows = []
            for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                for runs, left in _shortened([texts[i] for i in own]):
                    most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None, None, None)
                    rows.append((len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                                 [dict(zip(("start", "length", "period"), r)) for r in runs], left))
            out = pd.DataFrame(rows, columns=["n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({c: "Int64" for c in ("doc_id", "start", "length", "period", "exponent_milli")})

    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(
        shorten, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                 "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
