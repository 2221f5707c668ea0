"""Remove every byte inside a 50-byte string that a document with a smaller id holds too.

All 50-byte windows of a corpus are too many to sort, so they are sorted where it matters:

1. A window's *anchor* is the least hash of its 24-byte strings.  Equal windows
   have equal anchors, and neighbouring windows mostly share one, so a text
   becomes a few *runs*: an anchor and the bytes of all windows that have it.
   Shorter strings are often common phrases, by which unlike windows would meet.
2. Runs meet by anchor.  A run that a smaller document holds byte for byte goes
   entirely.  Of runs that share an anchor but differ, one of each kind goes on.
3. Those runs' bytes meet by anchor, and bucket-pointer refinement sorts their
   suffixes: windows in one bucket are equal, and the smallest document keeps them.
   An anchor with very many runs, as the edges of a common passage have, is dealt
   by document to several groups.  The windows that each group's smallest document
   keeps then meet once more, by their bytes.
4. What was found is joined to the texts and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.llm.saved import saved
from dunning.llm.shingles import GOLDEN, mix
from dunning.llm.suffix_buckets import packed, suffix_buckets

WINDOW, GRAM, LONGEST_RUN = 50, 24, 32
BUCKET_BYTES = 2_000_000
#: Runs of one anchor that are compared in one group; more are dealt to several.
MOST_RUNS = 5_000


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, content, first, last): runs of neighbouring windows with one anchor; content identifies their bytes."""
    n = len(text) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.uint32), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    eight, count = mix(packed(np.frombuffer(text, np.uint8))), len(text) - GRAM + 1
    grams = eight[:count]
    for at in range(8, GRAM, 8):
        grams = grams * GOLDEN + eight[at:at + count]
    least, width = grams, 1
    while width < WINDOW - GRAM + 1:
        step = min(width, WINDOW - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([[True], least[1:] != least[:-1]])
    since = np.arange(n) - np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    first = np.flatnonzero(since % LONGEST_RUN == 0)
    last = np.append(first[1:], n) - 1
    content = (last - first).astype(np.uint64)
    for at in (0, GRAM, WINDOW - GRAM):  # the first and the last window cover the run
        content = mix(mix(content * GOLDEN + grams[first + at]) + grams[last + at])
    return mix(least[first]).astype(np.uint32), content, first, last


def _run_keys(documents: DataFrame, buckets: int) -> DataFrame:
    """All runs as packed arrays, one row per bucket of anchors and batch of documents."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(text or b"")[:2] for text in batch["text"]]
            anchors, contents = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f[0]) for f in found])
            bucket = anchors % np.uint32(buckets)
            order = np.argsort(bucket, kind="stable")
            filled, cuts = np.unique(bucket[order], return_index=True)
            yield pd.DataFrame([(b, *(x[order[start:end]].tobytes() for x in (anchors, contents, ids)))
                                for b, start, end in zip(filled, cuts, [*cuts[1:], len(order)])],
                               columns=["bucket", "anchors", "contents", "ids"])

    return documents.mapInPandas(pack, "bucket int, anchors binary, contents binary, ids binary")


def compare_runs(most_runs: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """(doc_id, gone, open): contents of runs that a smaller document has, and of those to be compared by bytes.

    One more row, without a doc_id, has pairs of an anchor with more than ``most_runs``
    runs to be compared and the number of groups it needs (crowded).
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        anchors, contents, ids = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in
                                  (("anchors", np.uint32), ("contents", np.uint64), ("ids", np.int64)))
        order = np.lexsort((ids, contents, anchors))
        anchors, contents, ids = anchors[order], contents[order], ids[order]
        new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        new_content = new_anchor | np.concatenate([[True], contents[1:] != contents[:-1]])
        least = ids[np.maximum.accumulate(np.where(new_content, np.arange(len(ids)), 0))]
        at = np.flatnonzero(new_anchor)
        several = (np.add.reduceat(new_content, at, dtype=np.int64) > 1) & (np.minimum.reduceat(ids, at) < np.maximum.reduceat(ids, at))
        gone = ids > least
        keep_comparing = ~gone & several[np.cumsum(new_anchor) - 1]
        groups = -(-np.add.reduceat(keep_comparing, at, dtype=np.int64) // most_runs)
        crowded = np.stack([anchors[at].astype(np.int64), groups], axis=1)[groups > 1]
        wanted = np.flatnonzero(gone | keep_comparing)
        wanted = wanted[np.argsort(ids[wanted], kind="stable")]
        names, cuts = np.unique(ids[wanted], return_index=True)
        parts = np.split(wanted, cuts[1:]) if len(names) else []
        out = [(doc, contents[p[gone[p]]].tobytes(), contents[p[~gone[p]]].tobytes(), None) for doc, p in zip(names, parts)]
        out += [(None, None, None, crowded.tobytes())] if len(crowded) else []
        return pd.DataFrame(out, columns=["doc_id", "gone", "open", "crowded"]).astype({"doc_id": "Int64"})

    return compare


def _in(values: np.ndarray, lists: list[bytes] | None) -> np.ndarray:
    return np.isin(values, np.frombuffer(b"".join(lists if lists is not None else []), np.uint64))


def open_runs(crowded: dict[int, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The bytes of runs that have to be compared; those of crowded anchors in parts from 1 on, by document."""

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            spread = mix(batch["doc_id"].to_numpy(np.int64).view(np.uint64)).tolist()
            for doc_id, text, wanted, number in zip(batch["doc_id"], batch["text"], batch["open"], spread):
                anchor, content, first, last = runs(text)
                for i in np.flatnonzero(_in(content, wanted)):
                    own = int(anchor[i])
                    part = 1 + number % crowded[own] if own in crowded else 0
                    out.append((own, part, doc_id, first[i], text[first[i]:last[i] + WINDOW]))
            yield pd.DataFrame(out, columns=["anchor", "part", "doc_id", "first", "body"])

    return cut_out


def _compare_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, starts, body): windows of these runs that stand in a run of a smaller document.

    Of a crowded anchor's part, each other window has a row of its own, with its bytes.
    """
    lengths = rows["body"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), lengths)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    windows = np.flatnonzero(inside + WINDOW <= lengths[owner])
    bucket = suffix_buckets(np.frombuffer(b"".join(rows["body"]), np.uint8), WINDOW)[windows]
    ids = rows["doc_id"].to_numpy(np.int64)[owner[windows]]
    least = np.full(len(owner), np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, ids)
    found = least[bucket] < ids
    starts = rows["first"].to_numpy(np.int64)[owner[windows]] + inside[windows]
    marked = pd.DataFrame({"doc_id": ids[found], "start": starts[found]}).groupby("doc_id")["start"].agg(
        lambda s: s.to_numpy(np.int64).tobytes()).reset_index(name="starts").assign(body=None)
    if not rows["part"].iloc[0]:
        return marked
    text, kept = b"".join(rows["body"]), np.flatnonzero(~found)
    return pd.concat([marked, pd.DataFrame({
        "doc_id": ids[kept], "starts": [s.tobytes() for s in starts[kept]], "body": [text[w:w + WINDOW] for w in windows[kept]]})])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, gone, starts in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["gone"], batch["starts"]):
            text = text or b""
            edges = np.zeros(len(text) + 1, np.int64)
            if gone is not None:
                _, content, first, last = runs(text)
                whole = _in(content, gone)
                np.add.at(edges, first[whole], 1)
                np.add.at(edges, last[whole] + WINDOW, -1)
            if starts is not None:
                at = np.frombuffer(b"".join(starts), np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
            removed = np.cumsum(edges[:-1]) > 0
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if spans else text
            out.append((doc_id, len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})


def without_repeated_passages(documents: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that are left).

    Texts are UTF-8 bytes as given, not what is left of them; a null text is empty.
    ``kept`` is binary, for a cut may part the bytes of one character.  Rows without a
    doc_id stay whole and remove nothing.  Rows that repeat a doc_id count as one
    document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, round(size / BUCKET_BYTES))
    named = texts.where("doc_id is not null")
    marks = (_run_keys(named, buckets).groupBy("bucket")
             .applyInPandas(compare_runs(most_runs), "doc_id long, gone binary, open binary, crowded binary")
             .groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in ("gone", "open", "crowded"))))
    marks = saved(marks, "marks")
    pairs = b"".join(bytes(p) for r in marks.where("doc_id is null").select("crowded").collect() for p in r.crowded)
    crowded = dict(np.frombuffer(pairs, np.int64).reshape(-1, 2).tolist())
    compared = (named.join(marks.where(F.exists("open", lambda o: F.length(o) > 0)).hint("merge"), "doc_id")
                .select("doc_id", "text", "open").mapInPandas(open_runs(crowded), "anchor long, part long, doc_id long, first long, body binary")
                .groupBy((F.col("anchor") % buckets).alias("bucket"), "part")
                .applyInPandas(_compare_windows, "doc_id long, starts binary, body binary"))
    if crowded:
        compared = saved(compared, "compared")
        least = F.min("doc_id").over(Window.partitionBy("body"))
        again = compared.where("body is not null").withColumn("least", least).where("least < doc_id").drop("least")
        compared = compared.where("body is null").unionByName(again)
    compared = compared.groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))
    found = marks.select("doc_id", "gone").join(compared, "doc_id", "left")
    return texts.join(found.hint("merge"), "doc_id", "left").select("doc_id", "text", "gone", "starts").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
