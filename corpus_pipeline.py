"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of the input tables) and returns the rows
for the next one, with the columns of ``documents``; the last returns where each
piece of text lies in the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.exact_duplicates import exact_duplicates
from dunning.llm.language import UNKNOWN, identify_language, learn_prototypes
from dunning.llm.mixing import mixed_documents
from dunning.llm.near_duplicates import near_duplicates
from dunning.llm.packing import packed_sequences
from dunning.llm.saved import saved


def language_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every document with its predicted language; texts without any letter go.

    If no document has a label to learn from, those with letters keep theirs, which is null.
    """
    columns = docs.columns
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify_language(docs.withColumn("body", F.col("text")), prototypes)
    return named.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).withColumnRenamed("body", "text").select(*columns)


def _without_copies(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``find`` keeps; it marks rows (doc_id, text) as kept or not.

    Where an id stands on several rows, all rows are numbered in the order of their ids
    first, so that each is judged by its own text.  Rows without an id have no number.
    """
    marked = lambda rows: find(rows).where("not kept").select("doc_id").distinct()
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.join(marked(docs), "doc_id", "left_anti").select(*docs.columns)
    number = F.monotonically_increasing_id()
    in_order = docs.select(F.struct(*docs.columns).alias("row"), number.alias("place")).orderBy("row.doc_id", "place")
    numbered = saved(in_order.select("row", F.when(F.col("row.doc_id").isNotNull(), number).alias("doc_id")), "numbered")
    return numbered.join(marked(numbered.select("doc_id", "row.text")), "doc_id", "left_anti").select("row.*")


def exact_copies_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the largest id stays; of fully repeated rows, one."""

    def find(rows: DataFrame) -> DataFrame:
        ids = rows.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
        middle = ids.low + (ids.high - ids.low) // 2 if ids.low is not None else 0
        return exact_duplicates(rows, F.col("doc_id") > middle)

    return _without_copies(docs, find)


def near_copies_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, the one with the smallest id stays."""
    return _without_copies(docs, near_duplicates)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources at their target weights; documents may repeat or come in part."""
    return mixed_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("language", language_stage),
    ("exact copies", exact_copies_stage),
    ("near copies", near_copies_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, each result written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
