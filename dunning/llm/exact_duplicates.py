"""Exact duplicates: filters of an immutable snapshot screen the texts of a new batch.

Texts are equal when identical after lower-casing A-Z.  The snapshot's digests
are kept as static binary-fuse filters, one per shard of the digest space.  A
new batch is first grouped within itself, then each distinct digest is screened
by its shard's filter.  Only the few positives are looked up in the snapshot's
exact buckets, where the texts themselves are compared byte for byte.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.binary_fuse import BinaryFuseFilter, build
from dunning.llm.saved import saved

SHARD_KEYS = 1000


def _normalised():
    """The text with A-Z in lower case; other capitals stay, and a null text counts as empty."""
    return F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest) with the SHA-256 of each whole normalised text."""
    return documents.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(_normalised(), 256)).alias("digest"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n"))


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _shard(shards: int):
    """Shards are cut by the last digest bytes, which the filters' keys do not use."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 25, 7)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def snapshot_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One binary-fuse filter per shard of a snapshot's distinct digests."""

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        made = build(_keys(rows["digest"]))
        return pd.DataFrame([(rows["shard"][0], made.seed, made.segment, made.segments, made.fingerprints.tobytes())])

    return groups.select("digest", _shard(shards).alias("shard")).groupBy("shard").applyInPandas(
        make, "shard int, seed int, segment int, segments int, fingerprints binary")


def screened(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The incoming digest groups that the snapshot may hold."""

    def screen(incoming: pd.DataFrame, made: pd.DataFrame) -> pd.DataFrame:
        if made.empty or incoming.empty:
            return incoming.iloc[:0][["digest", "last_id", "n"]]
        row = made.iloc[0]
        fuse = BinaryFuseFilter(row.seed, row.segment, row.segments, np.frombuffer(row.fingerprints, np.uint16))
        return incoming[fuse.may_contain(_keys(incoming["digest"]))][["digest", "last_id", "n"]]

    return (groups.withColumn("shard", _shard(shards)).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(screen, "digest binary, last_id long, n long"))


def _same_bytes(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests of those pairs (digest, new_id, old_id) whose two texts agree byte for byte."""
    wanted = pairs.select("digest", F.explode(F.array("new_id", "old_id")).alias("doc_id"))
    texts = (documents.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id")
             .select("digest", _normalised().alias("text"))
             .where(F.unhex(F.sha2("text", 256)) == F.col("digest")))  # ids may repeat with other texts
    return texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low = high").select("digest")


def exact_duplicates(documents: DataFrame, is_new) -> DataFrame:
    """Group equal texts; of each group the row with the largest doc_id stays.

    ``is_new`` is a boolean Column over doc_id that tells the incoming batch from
    the snapshot.  Returns one row per input row: doc_id, keep_id, group_size,
    kept and text_sha256 (lower-case hexadecimal).  Null and empty texts are
    equal.  Rows without a doc_id are grouped like others; a group without any
    doc_id has a null keep_id, and all its rows stay.  Rows that repeat both
    doc_id and text are marked alike.
    """
    digests = saved(text_digests(documents).withColumn("is_new", F.coalesce(is_new, F.lit(True))), "digests")
    old, new = (saved(_groups(digests.where(side)), "groups") for side in ("not is_new", "is_new"))
    shards = max(1, old.count() // SHARD_KEYS)
    known = (screened(new, snapshot_filters(old, shards), shards)
             .select("digest", F.col("last_id").alias("new_id"), F.col("n").alias("n_new"))
             .join(old.select("digest", F.col("last_id").alias("old_id"), F.col("n").alias("n_old")), "digest"))
    known = saved(known, "known")
    confirmed = known.join(_same_bytes(documents, known), "digest").select(
        "digest", F.greatest("new_id", "old_id").alias("keep_id"), (F.col("n_new") + F.col("n_old")).alias("group_size"))
    confirmed = saved(confirmed, "confirmed")
    own = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    groups = own.join(confirmed, "digest", "left").select(
        "digest", "is_new", F.coalesce("keep_id", "last_id").alias("keep_id"), F.coalesce("group_size", "n").alias("group_size"))
    return digests.join(groups, ["digest", "is_new"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
