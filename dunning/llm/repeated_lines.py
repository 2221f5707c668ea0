"""Remove passages of lines and sentences that the corpus held before, by windows of three.

Texts are split after each line and each sentence, for a passage may start and end
within a line.  Every three consecutive sentences are hashed.  A window that also
stands earlier, in a document with a smaller doc_id or further up in the same one,
marks its three sentences; overlapping marks merge, so a passage of any length goes
as a whole while single common sentences stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.llm.saved import saved

WINDOW = 3
#: Where texts are split: the line end or space stays with the sentence before it.
SENTENCE_END = r"(?<=\n)|(?<=[.!?] )"
#: The same places, without the line ends and spaces.
SEPARATOR = r"[\n ](?<=\n|[.!?] )"
#: Marks that end a sentence without a space.
WIDE_MARKS = "。！？"


def _split(pattern: str) -> Column:
    """The text's sentences; most texts have no wide marks, and looking for them at every place takes long."""
    wide = reduce(Column.__or__, (F.contains(F.col("text"), F.lit(mark)) for mark in WIDE_MARKS))
    return F.when(wide, F.split("text", f"{pattern}|(?<=[{WIDE_MARKS}])")).otherwise(F.split("text", pattern))


def sentence_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, at, low, high): each window of sentences that holds a word, by its first one and a 128-bit hash."""
    def window(i: Column) -> Column:
        part = [F.get("sentences", i + k) for k in range(WINDOW)]
        wordy = [F.ltrim(p, F.lit(" \t\n\x0b\f\r")) != "" for p in part]
        return F.when(wordy[0] | wordy[1] | wordy[2], F.struct(
            i.alias("at"), F.xxhash64(*part).alias("low"), F.xxhash64(F.lit(1), *reversed(part)).alias("high")))

    places = F.sequence(F.lit(0), F.size("sentences") - WINDOW)
    return (documents.where("doc_id is not null").select("doc_id", _split(SEPARATOR).alias("sentences"))
            .select("doc_id", F.explode(F.when(F.size("sentences") >= WINDOW, F.transform(places, window))).alias("w"))
            .where("w is not null").select("doc_id", "w.*"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_sentences, n_removed and the text that is left.

    A line without a sentence end counts as one sentence.  Texts are judged as given,
    not by what is left of others.  A null text stays null, with 0 sentences; texts of
    fewer than three stay whole.  Rows without a doc_id are left as they are and mark
    nothing.  Rows that repeat a doc_id count as one document.
    """
    windows = saved(sentence_windows(documents), "windows")
    first = saved(windows.groupBy("low", "high").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "repeated")
    later = (windows.join(first.hint("merge"), ["low", "high"]).where(F.struct("doc_id", "at") > F.col("first"))
             .groupBy("doc_id").agg(F.collect_set("at").alias("starts")))
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + (WINDOW - 1))))
    left = F.when(F.col("starts").isNull(), F.sequence(F.lit(0), F.size("sentences") - 1)).otherwise(
        F.array_except(F.sequence(F.lit(0), F.size("sentences") - 1), covered))
    marked = (documents.select("doc_id", "text").join(later.hint("merge"), "doc_id", "left")
              .withColumn("sentences", F.coalesce(_split(SENTENCE_END), F.array().cast("array<string>"))))
    return (marked.withColumn("left", F.when(F.size("sentences") > 0, left))
            .select("doc_id", F.size("sentences").cast("long").alias("n_sentences"),
                    F.coalesce(F.size("sentences") - F.size("left"), F.lit(0)).cast("long").alias("n_removed"),
                    F.when(F.col("starts").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform("left", lambda i: F.get("sentences", i)), "")).alias("text")))
