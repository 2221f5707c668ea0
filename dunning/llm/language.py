"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1.  The three letters of an n-gram
are permuted by their place and multiplied (bound) into the n-gram's vector,
and a text's vector is the sum (bundle) of those of all its n-grams.  A language
prototype bundles all texts known to be in it; a text takes the language whose
prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.shingles import GOLDEN, mix

UNKNOWN = "und"
PLANES = 16  # of 64 coordinates each: vectors have 1,024
GRAMS_AT_ONCE = 4096
TEXTS_AT_ONCE = 250


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letter_bits(points: np.ndarray) -> np.ndarray:
    """A random bit vector for each code point, as rows of 64-bit planes; a set bit stands for -1."""
    return mix(points[:, None] * GOLDEN + np.arange(1, PLANES + 1, dtype=np.uint64)[None, :] * np.uint64(0xD1342543DE82EF95))


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-letter runs of a lower-cased text with their counts; one space stands for all between words."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letter = _is_letter()[points]
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    points = np.where(letter, points, np.uint64(32))
    points = points[letter | np.concatenate([[True], letter[:-1]])]
    coded = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    return np.unique(coded, return_counts=True)


def bundle(coded: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the n-grams' vectors, each as often as counted."""
    total = np.zeros(PLANES * 64)
    mask = np.uint64((1 << 21) - 1)
    for i in range(0, len(coded), GRAMS_AT_ONCE):
        part, n = coded[i:i + GRAMS_AT_ONCE], counts[i:i + GRAMS_AT_ONCE].astype(np.float32)
        bits = (np.roll(_letter_bits(part >> np.uint64(42)), 2, axis=1)
                ^ np.roll(_letter_bits((part >> np.uint64(21)) & mask), 1, axis=1) ^ _letter_bits(part & mask))
        ones = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)
        total += n.sum(dtype=np.float64) - 2.0 * (n @ ones)
    return total


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit prototype per language from rows (text, lang); one vector per language reaches the driver."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for first in range(0, len(texts), TEXTS_AT_ONCE):
                    found = [grams(text) for text in texts.iloc[first:first + TEXTS_AT_ONCE]]
                    coded, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                    counts = np.bincount(at, np.concatenate([f[1] for f in found]), len(coded)) if len(coded) else at
                    totals[lang] = totals.get(lang, 0) + bundle(coded, counts)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(total)), "total": np.rint(total).astype(np.int64)})

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInPandas(sums, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("vector")).collect())
    vectors = {row.lang: np.array([v.total for v in row.vector], float) for row in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def identify_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """All columns of ``documents`` but its text, with lang_pred and score (the cosine, 0 at least).

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if no prototype was learnt.  Ties go to the first language by name.  Result
    columns replace columns of the same name.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values()))

    def guess(text: str | None) -> tuple[str, float]:
        coded, counts = grams(text)
        if not len(coded) or not names:
            return UNKNOWN, 0.0
        vector = bundle(coded, counts)
        cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(np.argmax(cosines))
        return names[best], float(np.clip(cosines[best], 0.0, 1.0))

    @F.pandas_udf("lang_pred string, score double")
    def guesses(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(text) for text in texts], columns=["lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "lang_pred", "score")]
    return documents.select(*others, guesses("text").alias("guess")).select(*others, "guess.lang_pred", "guess.score")
