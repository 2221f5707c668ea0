"""Group the spelling variants of a corpus's words: each rare word points to the common word one edit away.

Letters are hashed to a few symbols.  Every word's reduced form is turned into
all forms one edit away, and these are joined with the reduced forms of all
words.  Words one edit apart have reduced forms at most one edit apart, so no
pair is missed, and the few symbols keep the forms to look up few.  The original
words decide.  A pair is looked up from one side only: insertions are the
deletions of the longer word, replacements go to higher symbols.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.saved import saved
from dunning.llm.shingles import GOLDEN

LEAST_LETTERS = 7
#: A word is a variant of a near word at least so many times as frequent.
TIMES_AS_FREQUENT = 10
#: Letters are hashed to so many symbols.  More symbols give more forms to look up, but fewer false pairs to compare.
SYMBOLS = 6
#: Distinct words counted in a task before it passes them on.
COUNTED_AT_ONCE = 100_000


def count_runs(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    """Counts of the letter runs in batches of texts, passed on whenever COUNTED_AT_ONCE words are known."""

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    runs, counts = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}"), Counter()
    for batch in batches:
        for text in batch.column("text").drop_null():  # one at a time: a batch may hold much text
            counts.update(runs.findall(text.as_py().lower().decode("utf-8", "replace")))
            if len(counts) > COUNTED_AT_ONCE:
                yield table()
                counts.clear()
    yield table()


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): runs of the letters A-Z and U+00C0 to U+00FF in all texts, with A-Z in lower case."""
    return (documents.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(lambda batches: count_runs(batches, least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def reduced_forms(words: pd.Series, symbols: int = SYMBOLS) -> pd.DataFrame:
    """(own, near) of each word: its reduced form and the forms to look up, as 64-bit numbers.

    A form is a polynomial of its symbols, so one edit changes one term or shifts the rest.
    """
    own, near = np.zeros(len(words), np.int64), np.empty(len(words), object)
    lengths = words.str.len().to_numpy()
    powers = np.cumprod(np.full(lengths.max() + 1 if len(words) else 1, GOLDEN))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.iloc[rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), length).astype(np.uint64)
        symbol = ((letters * GOLDEN) >> np.uint64(32)) % np.uint64(symbols) + np.uint64(1)
        terms = symbol * powers[:length]
        form = terms.sum(axis=1, dtype=np.uint64)
        before = np.cumsum(terms, axis=1) - terms
        shifted = np.concatenate([symbol[:, 1:] * powers[:length - 1], np.zeros((len(rows), 1), np.uint64)], axis=1)
        after = np.cumsum(shifted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        # deleting any letter of a row of equal symbols gives the same form: take the last
        last = np.concatenate([symbol[:, 1:] != symbol[:, :-1], np.ones((len(rows), 1), bool)], axis=1)
        forms, wanted = [form[:, None], before + after], [np.ones((len(rows), 1), bool), last]
        for other in range(2, symbols + 1):
            forms.append(form[:, None] + (np.uint64(other) - symbol) * powers[:length])
            wanted.append(symbol < other)
        forms, wanted = np.concatenate(forms, axis=1).view(np.int64), np.concatenate(wanted, axis=1)
        own[rows] = form.view(np.int64)
        for row, found, of_use in zip(rows, forms, wanted):
            near[row] = found[of_use]
    return pd.DataFrame({"own": own, "near": near})


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, near, near_n) for all ordered pairs of ``words`` (word, n) one inserted, deleted or replaced letter apart."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch, reduced_forms(batch["word"], symbols)], axis=1)

    reduced = saved(words.select("word", "n").mapInPandas(reduce, "word string, n long, own long, near array<long>"), "reduced")
    lookups = reduced.select(F.struct("word", "n").alias("a"), F.posexplode("near").alias("place", "form"))
    # words of one reduced form find each other from both sides, at place 0
    pairs = (lookups.join(reduced.select(F.struct("word", "n").alias("b"), F.col("own").alias("form")), "form")
             .where((F.col("place") > 0) | (F.col("a.word") < F.col("b.word")))
             .where(F.levenshtein("a.word", "b.word", 1) == 1))
    return (pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
            .select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n")))


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 2,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """The frequent form of every word of at least ``least_letters`` letters and ``least_count`` occurrences.

    Returns one row per distinct word: word, form (the most frequent of its near
    words, by code point if several, if ``times`` as frequent as the word; else
    null), root (where following forms from word to word ends; the word itself
    without a form), n (occurrences), n_near (words one edit away) and form_n.
    Null texts have no words; an empty corpus gives an empty table.
    """
    words = saved(word_counts(documents, least_letters).where(F.col("n") >= least_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    frequent = -F.col("best.col1") >= times * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")), "forms")
    # every step multiplies the count, so chains are short; each join doubles the steps taken
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.floor(math.log(most, times)) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
