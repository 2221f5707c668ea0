"""Ready-to-run queries: each operator over the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.benchmark_overlap import benchmark_overlap
from dunning.llm.exact_duplicates import exact_duplicates
from dunning.llm.language import identify_language, learn_prototypes
from dunning.llm.mixing import plan_mix, word_count
from dunning.llm.near_duplicates import near_duplicates
from dunning.llm.packing import packed_sequences
from dunning.llm.repeated_lines import without_repeated_lines
from dunning.llm.repeated_passages import without_repeated_passages
from dunning.llm.repetition import repetition_quality


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _draw(parts: int):
    """A fixed pseudo-random number below ``parts`` for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    sized = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(sized).select("doc_id", "size", "source_size", "target",
                                  (F.col("whole") * F.col("size") + F.col("picked")).cast("long").alias("taken"), "source")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share 85 % of their five-word shingles, for every document."""
    return near_duplicates(documents(spark, folder), percent=85)


def language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", F.coalesce(_draw(3) == 1, F.lit(False)).alias("held_out"))
    prototypes = learn_prototypes(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), prototypes)


def repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    return repetition_quality(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document; the older half of the ids is the snapshot."""
    docs = documents(spark, folder)
    ids = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = ids.low + (ids.high - ids.low) // 2 if ids.low is not None else 0
    return exact_duplicates(docs, F.col("doc_id") > middle)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return packed_sequences(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that the corpus held before."""
    return without_repeated_lines(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in 50-byte strings that smaller ids hold, and the digest of the rest."""
    return without_repeated_passages(documents(spark, folder)).drop("kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which items."""
    found = benchmark_overlap(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def run_columns(found: DataFrame) -> DataFrame:
    """The periodic runs of documents with digests in place of the list of runs and the shortened text."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("doc_id", "n_runs", "start", "length", "period", "exponent_milli",
                        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
