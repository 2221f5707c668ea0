"""Near-duplicate documents: SuperMinHash banding, exact verification, union-find grouping.

1. Every text becomes its set of distinct word shingles.  Texts with the same
   set form one class, represented by its smallest doc_id, so thousands of
   copies cost one comparison.
2. A representative's SuperMinHash signature is cut into bands.  Two sets that
   agree in a band are candidates.  With the default 24 bands of 5 places a
   pair of similarity 0.85 is missed once in a million, one of 0.8 once in
   fourteen thousand.
3. Candidates meet in *cells*: the members of a band's bucket, or two blocks of
   them where the bucket is large, so that no group lands whole in one task.
   Buckets with the same members are compared once.  A cell computes the true
   similarities on full shingle sets and returns a spanning forest of the
   links, never all pairs.
4. Alternating stars join the forests of all cells into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.components import component_roots
from dunning.llm.saved import saved
from dunning.llm.shingles import shingle_set
from dunning.llm.superminhash import band_keys, signature

CELL_MEMBERS = 500
CELL_SHINGLES = 400_000


def _signed(documents: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, band_keys) per document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, width)
                keys = band_keys(signature(shingles, bands * rows), rows).view(np.int64) if len(shingles) else None
                out.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_key", "band_keys"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, band_keys array<long>")


def _links_in_cell(width: int, percent: int):
    """Links of one cell as a spanning forest: members of the first block against all, or block against block."""

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id").reset_index(drop=True)
        sets = [shingle_set(text, width) for text in cell["text"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        ids, part = cell["doc_id"].to_numpy(), cell["part"].to_numpy()
        root = np.arange(len(ids))
        marked = np.zeros(len(names), np.int64)
        links = []
        for i in range(len(ids)):
            own = numbers[starts[i]:starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[numbers], starts)
            marked[own] = 0
            near = 100 * shared >= percent * (sizes + sizes[i] - shared)
            if (part != part[0]).any():  # two blocks: each has its own cell for links within it
                near &= part != part[i]
            for j in np.unique(root[near & (root != root[i])]):
                links.append((ids[i], ids[np.flatnonzero(near & (root == j))[0]]))
                root[root == j] = root[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5, bands: int = 24, rows: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (doc_id = component_id).
    Words are lower-cased A-Z.  A text with fewer than ``width`` words is one
    shingle of all its words; a null text or one without words has an empty set
    and is linked with nothing.  Rows without a doc_id take part in no group and
    are kept.  Rows that repeat a doc_id count as one document of several texts.
    """
    signed = saved(_signed(documents, width, bands, rows), "signatures")
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc_id"), F.first("band_keys").alias("band_keys"), F.first("n_shingles").alias("n_shingles")))
    classes = saved(classes, "classes")
    members = classes.select("doc_id", "n_shingles", F.explode("band_keys").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                    F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.min("doc_id").alias("least"))
               .where("n > 1").dropDuplicates(["n", "shingles", "who", "least"])
               .select("bucket", F.ceil(F.greatest(F.col("n") / CELL_MEMBERS, F.col("shingles") / CELL_SHINGLES)).cast("int").alias("blocks")))
    # a block meets itself and every other block: cell (i, j) holds blocks i and j
    block = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks")).cast("int")
    wanted = (members.join(buckets, "bucket").withColumn("part", block)
              .select("doc_id", "part", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("doc_id", "part", F.struct("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).alias("cell"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("cell", "part")).alias("cells")))
    cells = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(wanted, "doc_id")
             .select("doc_id", "text", F.explode("cells").alias("at")).select("doc_id", "text", "at.*"))
    links = cells.groupBy("cell").applyInPandas(_links_in_cell(width, percent), "a long, b long")
    roots = component_roots(links)
    grouped = (classes.select("set_key", F.col("doc_id").alias("node"))
               .join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("root")))
    joined = signed.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("set_key")).alias("set_key"))
    component = F.coalesce("root", "doc_id")
    return (joined.join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
