"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

Word hashes are rolled into windows of several lengths; a window that the text
held before covers its words.  A text fails when the characters covered exceed
the share allowed for any length, or when repeated lines do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.shingles import windows, word_hashes

#: Greatest share of a text's word characters inside repeated runs of so many words.
#: The shares are those of the repetition rules published with the Gopher model.
MOST_IN_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Greatest share of word characters in lines that equal an earlier line.
MOST_IN_LINES = 0.20
#: The window of the plain rule, in words, and its limits.
PLAIN_WINDOW, PLAIN_PERCENT, LEAST_WORDS = 8, 30, 20

# What each byte counts for: 1 if it starts a character that is not white space; 1 if it is one of the symbols.
STARTS = np.array([(b & 0xC0) != 0x80 and b not in b" \t\n\v\f\r" for b in range(256)], np.int64)
SYMBOLS = np.array([b in b"#*$%&|<>" for b in range(256)], np.int64)


def repeated_words(hashes: np.ndarray, width: int, first_too: bool = False) -> np.ndarray:
    """Which words lie in a window of ``width`` words that the text holds earlier, or (``first_too``) later."""
    rolled = windows(hashes, width)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(rolled) > 1:
        order = np.argsort(rolled, kind="stable")
        same = rolled[order[1:]] == rolled[order[:-1]]
        if same.any():
            twice = np.zeros(len(rolled), bool)
            twice[order[1:][same]] = True
            if first_too:
                twice[order[:-1][same]] = True
            at = np.flatnonzero(twice)
            covered[at] += 1
            covered[at + width] -= 1
    return np.cumsum(covered[:-1]) > 0


def characters(text: bytes) -> int:
    return int(STARTS[np.frombuffer(text, np.uint8)].sum())


def judge(text: bytes | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, most_repeated, base_failed, kept) of one text."""
    text = text or b""
    words = text.split()
    hashes = word_hashes(words)
    total = characters(text)
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += characters(line)
        elif line.strip():
            seen.add(line)
    plain = int(repeated_words(hashes, PLAIN_WINDOW, first_too=True).sum())
    failed = len(words) < LEAST_WORDS or 100 * plain > PLAIN_PERCENT * len(words)
    worst = dup_chars / total / MOST_IN_LINES if total else 0.0
    sizes = None
    for width, most in MOST_IN_REPEATED.items():
        covered = repeated_words(hashes, width)
        if not covered.any():  # then no longer run repeats either
            break
        if sizes is None:
            sizes = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, len(words))
        worst = max(worst, float(sizes[covered].sum()) / total / most)
    symbols = int(SYMBOLS[np.frombuffer(text, np.uint8)].sum())
    return len(words), total, symbols, dup_lines, plain, worst, failed, not failed and worst <= 1


def repetition_quality(documents: DataFrame) -> DataFrame:
    """One row per input row: doc_id, the counts of :func:`judge`, base_failed and kept.

    ``most_repeated`` is the repeated share relative to what is allowed, for the
    worst run length; above 1 the text fails.  Null and empty texts have zero
    words and fail the plain rule.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "most_repeated", "base_failed", "kept"]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rated = pd.DataFrame([judge(text) for text in batch["text"]], columns=names)
            rated.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield rated

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(
        rate, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "most_repeated double, base_failed boolean, kept boolean")
