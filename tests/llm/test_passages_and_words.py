"""Benchmark passages, periodic runs and spelling variants against brute force, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dunning.llm.benchmark_overlap import benchmark_overlap
from dunning.llm.periodic_runs import periodic_runs, without_periodic_runs
from dunning.llm.shingles import mix
from dunning.llm.spelling import count_runs, near_words, spelling_variants
from dunning.llm.wavelet_tree import WaveletTree

SCHEMA = "doc_id long, text string, items string, start long, word string, n long"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _brute_overlap(text, items, width=10):
    """(n_words, hit words, ids found) by comparing every stretch of words."""
    def split(t):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())

    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        size = min(width, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        places = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows] if size else []
        hit.update(j for i in places for j in range(i, i + size))
        found.update({str(item_id)} if places and item_id is not None else ())
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_benchmark_overlap(spark, block_bytes):
    draw = random.Random(3)
    vocabulary = ["a", "the", "Élan", "x1", "42", "naïve", "word", "日本", "longerword", "thing"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(10, 30)))) for i in range(20)]
    items += [(20, "only three words"), (21, "one"), (22, None), (23, " ... "), (None, "an item without id"), (2, "a second text of item two"),
              (5, items[5][1]), (24, items[5][1])]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 200))) for _ in range(40)]
    texts += [f"before, {text}! after" for _, text in items if text]
    texts += [items[3][1].upper().replace(" ", "--"), items[4][1].replace(" ", ""), None, "", "\n", "one", "One.", "\x00one\n\x00", "ones",
              " ".join(items[6][1].split()[:9]), "filler " * 300_000 + items[7][1], "only three", "words"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in benchmark_overlap(_documents(spark, texts), benchmark, block_bytes=block_bytes).collect():
        n_words, hit, found = _brute_overlap(texts[row["doc_id"]], items)
        spans = {j for s in row["spans"] for j in range(s["start"], s["end"])}
        assert (row["n_words"], spans, row["items"]) == (n_words, hit, found)
        assert (row["n_hit"], row["contaminated"]) == (len(hit), bool(hit))


def test_benchmark_overlap_without_rows(spark):
    texts, items = _documents(spark, ["some text"]), spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert [r["contaminated"] for r in benchmark_overlap(texts, items.limit(0)).collect()] == [False]
    assert benchmark_overlap(texts.limit(0), items).count() == 0


def _brute_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _looping_words(draw):
    """Words of few kinds in which some passages repeat, some of them with repeats inside."""
    words = [draw.randrange(draw.choice([1, 2, 5, 50])) for _ in range(draw.randint(0, 250))]
    for _ in range(draw.randint(0, 3) if len(words) > 30 else 0):
        start = draw.randrange(len(words) - 10)
        period = draw.randint(1, max(1, (len(words) - start) // 3))
        if period > 6 and draw.random() < 0.4:
            words[start:start + period - 3] = [words[start]] * (period - 3)
        for i in range(start + period, min(len(words), start + draw.randint(2, 6) * period)):
            words[i] = words[i - period]
    return words


def test_periodic_runs_of_word_hashes():
    draw = random.Random(4)
    for _ in range(1500):
        words = _looping_words(draw)
        assert periodic_runs(mix(np.array(words, np.uint64) + np.uint64(1))) == _brute_runs(words)


def test_without_periodic_runs(spark):
    draw = random.Random(6)
    texts = ["  ".join(f"w{w}" for w in _looping_words(draw)) for _ in range(80)]
    texts += [None, "", " \n", "la " * 23, "la " * 24, texts[3], texts[3], "Da da " * 20, "a b c d e f g h\n" * 50_000]
    for row in without_periodic_runs(_documents(spark, texts)).collect():
        words = (texts[row["doc_id"]] or "").split()
        runs = _brute_runs(words) if len(words) < 10_000 else [(0, len(words), 8)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *most)
        assert row["exponent_milli"] == (1000 * most[1] // most[2] if runs else None)


def test_wavelet_tree():
    draw = np.random.default_rng(1)
    values = draw.permutation(500)[:300]
    start, limit = draw.integers(0, 300, 1000), draw.integers(0, 500, 1000)
    end = draw.integers(start, 301)
    found = WaveletTree(values, 500).successor(start, end, limit)
    for s, e, x, got in zip(start, end, limit, found):
        assert got == min((v for v in values[s:e] if v >= x), default=-1)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_spelling_variants(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(250)] + ["aaaaaaaaaa", "aaaaaaaaa", "straßenbahn", "strassenbahn"]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    texts += ["Letters letters LETTERS; leters-leters " * 12, "letterz, letterz", "lettterz 1lettterz", None, "", "short words only", "ÉTÉÉTÉÉTÉ étéétéété"]
    texts += ["chainword " * 3 + "chainwords " * 40 + "chainwordss " * 600 + "chainwordsss " * 9000]
    texts += [f"{words[0]} " * 1000, "x" * 100_000 + " " + "x" * 100_000]
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]{7,}", "".join(c.lower() if c.isascii() else c for c in t)))
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    got = {r["word"]: r for r in spelling_variants(_documents(spark, texts)).collect()}
    assert got.keys() == counts.keys()
    assert any(form.values()) and any(form[f] for f in form.values() if f)
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(got[w]) == (w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None)


def test_near_words_do_not_depend_on_the_reduced_alphabet(spark):
    words = spark.createDataFrame([("".join(random.Random(i).choices("abcd", k=4 + i % 3)), 1) for i in range(200)], "word string, n long").distinct()
    found = [sorted(map(tuple, near_words(words, symbols).collect())) for symbols in (1, 3, 9)]
    assert found[0] and found[0] == found[1] == found[2]


def test_spelling_variants_of_an_empty_corpus(spark):
    assert spelling_variants(_documents(spark, [None, ""])).count() == 0


def test_few_words_are_held_while_counting():
    letters = "abcdefghijklmnopqrst"
    words = ["invente" + "".join(letters[i // 20 ** k % 20] for k in range(5)) for i in range(250_000)]
    texts = pa.array([" ".join(words[i:i + 1000]).encode() for i in range(0, len(words), 1000)] + [None, words[0].encode()])
    tables = list(count_runs(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 7))
    assert max(t.num_rows for t in tables) <= 101_000
    counts = Counter()
    for t in tables:
        counts.update(dict(zip(t["word"].to_pylist(), t["n"].to_pylist())))
    assert counts == Counter(words + words[:1])
