"""Connected components of a large link table, by alternating stars.

Each round first links every node's larger neighbours to its smallest
neighbour, then every node's smaller neighbours to the smallest of them, until
the table no longer changes and each component is a star around its least node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).  Only
minima are gathered per node, never neighbour lists, so a hub with a third of
all links is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.saved import saved


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that links (a, b) join to a smaller one; root is the least of its component."""
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs = saved(pairs, "links")
    before = None
    while (now := _fingerprint(pairs)) != before and now[0]:
        before = now
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = saved(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
    return pairs
