"""Find documents that hold passages of benchmark items, so that they can be left out of training.

Texts count as words of letters, digits and non-ASCII characters, A-Z
lower-cased.  Every run of ten consecutive words of an item is searched for in
every document with a Wu-Manber search; an item of fewer words is searched whole.

The benchmark is searched for in blocks of bounded size, one pass over the
documents for each, so its size is limited neither by the driver's memory nor by
a task's.  No document is ever shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dunning.llm.saved import saved
from dunning.llm.suffix_buckets import packed
from dunning.llm.wu_manber import StringSearch

WINDOW_WORDS = 10
#: Bytes of benchmark text searched for in one pass.  The driver and every task hold some 30 times as much.
BLOCK_BYTES = 4 << 20
#: Bytes of document text searched at a time; a longer text is searched alone.
TEXT_BYTES = 4 << 20

SPACE, BETWEEN = 32, 10
#: What each byte is read as: a letter or digit as itself in lower case, all other ASCII as a space.
READ_AS = np.array([b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)], np.uint8)
READ_AS[ord("A"):ord("Z") + 1] += 32
FOUND = "doc_id long, n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"


def item_windows(items: list[Row], width: int) -> dict[int, dict[bytes, set[str | None]]]:
    """The ids of the items that hold each window, by the window's number of words."""
    windows = defaultdict(lambda: defaultdict(set))
    for item in items:
        words = bytes(item.text or b"").translate(READ_AS.tobytes()).split()
        size = min(width, len(words))
        for first in range(len(words) - size + 1 if size else 0):
            windows[size][b" %b " % b" ".join(words[first:first + size])].add(item.item_id)
    return windows


def _plain(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as words between single spaces, and the places of the marks before, between and after them."""
    sizes = np.array([len(t) + 3 for t in texts])
    data = READ_AS[np.frombuffer(b"   ".join([b"", *texts, b""]), np.uint8)]
    marks = np.concatenate([[0], np.cumsum(sizes)]) + 1
    data[marks] = BETWEEN
    keep = np.concatenate([[True], (data[1:] != SPACE) | (data[:-1] != SPACE)])
    return data[keep], np.cumsum(keep)[marks] - 1


def search_texts(texts: list[bytes], searches: list[tuple[int, StringSearch, list]], known: list[list]) -> Iterator[tuple]:
    """(n_words, n_hit, spans, items) of each text; ``known`` holds the spans found in earlier passes."""
    data, marks = _plain(texts)
    starts = np.concatenate([(data[:-1] == SPACE) & (data[1:] != BETWEEN) & (data[1:] != SPACE), [False]])
    number = np.cumsum(starts)  # of words that start at or before each place
    bounds = number[marks]
    cover = np.zeros(bounds[-1] + 1, np.int64)
    for i in range(len(texts)):
        for start, end in known[i]:
            cover[bounds[i] + start] += 1
            cover[bounds[i] + end] -= 1
    items = defaultdict(set)
    runs = packed(data)
    for size, search, owners in searches:
        places, strings = search.find(runs)
        first = number[places] - 1
        np.add.at(cover, first, 1)
        np.add.at(cover, first + size, -1)
        text = np.searchsorted(marks, places, "right") - 1
        for i, string in np.unique(np.stack([text, strings], axis=1), axis=0).tolist():
            items[i].update(owners[string])
    hit = np.cumsum(cover) > 0
    for i in range(len(texts)):
        own = hit[bounds[i]:bounds[i + 1]]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).reshape(-1, 2).tolist() if own.any() else []
        yield len(own), int(own.sum()), edges, items[i] - {None}


def _pass(found: DataFrame, items: list[Row], width: int) -> DataFrame:
    """One pass: what the documents hold of these items, added to what earlier passes found."""
    searches = found.sparkSession.sparkContext.broadcast(
        [(size, StringSearch(list(windows)), list(windows.values())) for size, windows in item_windows(items, width).items()])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            known = [[(s["start"], s["end"]) for s in spans] for spans in batch["spans"]]
            group = np.cumsum([len(t) for t in texts]) // TEXT_BYTES
            rows = []
            for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                rows += search_texts([texts[i] for i in own], searches.value, [known[i] for i in own])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "text": batch["text"],
                "n_words": [r[0] for r in rows], "n_hit": [r[1] for r in rows],
                "spans": [[{"start": s, "end": e} for s, e in r[2]] for r in rows],
                "items": [sorted({*r[3], *old}) for r, old in zip(rows, batch["items"])]})

    return found.mapInPandas(search, f"{FOUND}, text binary")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document holds of the texts of ``benchmark`` (item_id, text).

    Returns one row per input row: doc_id, n_words, n_hit (words inside any window
    found), spans (those words as [start, end) word numbers), items (ids of the
    items found, as strings, sorted, each once) and contaminated (n_hit > 0).
    A null text has no words.  Items without words are never found; an item
    without an id marks words but is not listed.  With an empty benchmark every
    document is clean.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                             F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        if block:
            found = saved(found, "searched")
        found = _pass(found, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect(), width)
    return found.select("doc_id", "n_words", "n_hit", "spans", "items", (F.col("n_hit") > 0).alias("contaminated"))
