"""Joins that stay balanced when one key holds a large share of the rows.

``skew_split_join`` joins a large, possibly skewed side to a side that has at
most one row per key.  Keys holding more rows than one shuffle partition
should take are found with a partial aggregation; there can be at most one
such key per partition, so their rows on the unique side have a proven size
bound and are broadcast.  Those keys are joined without a shuffle; all other
keys are joined by Spark's usual shuffle join.  The result is the same as a
plain join, whatever the session's adaptive settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, partitions: int) -> list:
    """Keys of ``df`` holding more than 1/``partitions`` of its rows (at most
    ``partitions`` keys; null keys excluded)."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).collect()[0][0]
    if total == 0:
        return []
    threshold = max(total // max(partitions, 1), 1)
    return [r[key] for r in counts.filter(F.col("_n") > threshold).select(key).collect()]


def skew_split_join(big: DataFrame, unique: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``big.join(unique, key, how)`` for a ``unique`` side with at most one row
    per key, with the hot keys of ``big`` joined against a broadcast copy of
    their few ``unique`` rows."""
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(big, key, partitions)
    if not hot:
        return big.join(unique, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(unique.filter(is_hot)), key, how)
    cold_part = big.filter(~is_hot | F.col(key).isNull()).join(unique.filter(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
