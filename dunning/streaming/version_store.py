"""A key-bucketed Parquet store of the current version of each feed key.

Streaming jobs keep the newest version of every key in Parquet files
partitioned by ``_bucket`` (a hash of the key).  A micro-batch rewrites only
the buckets its keys fall in.  The merge keeps, per key, the newest of the
stored and the incoming versions (latest landing day, then landing time, then
smallest content hash), which is commutative and idempotent: files may arrive
in any order and a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunning import specs
from dunning.operators.dedup import keep_max_by, newest_version_order
from dunning.operators.silver import LANDED_DAY, LANDED_TS

BUCKET = "_bucket"
BATCH = "_batch"


def bucket_of(key: Column, n_buckets: int) -> Column:
    """The store bucket of a key (null keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: list[int]) -> DataFrame:
    """Stored rows of the given buckets (empty when the store is new)."""
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return stored.filter(F.col(BUCKET).isin(buckets))


def write_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets present in ``df``; other buckets stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def touched_buckets(df: DataFrame) -> list[int]:
    """The bucket numbers a batch touches (at most the store's bucket count)."""
    return sorted(r[BUCKET] for r in df.select(BUCKET).distinct().collect())


def newest_per_key(versions: DataFrame, key: str) -> DataFrame:
    """One row per key: the newest version among ``versions``."""
    return keep_max_by(versions, [key], newest_version_order(LANDED_DAY, LANDED_TS, specs.RECORD_ID))


def prepare_merge(
    spark: SparkSession, path: str, incoming: DataFrame, key: str, n_buckets: int, batch_id: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan the merge of incoming versions (one per key) into the store.

    Returns the stored versions of the incoming keys before the merge, the
    winners of those keys after it, and the merged rows of every touched
    bucket (to pass to ``write_buckets``).  All are checkpointed, so they stay
    valid once the store is rewritten.
    """
    incoming = incoming.withColumn(BUCKET, bucket_of(F.col(key), n_buckets)).withColumn(
        BATCH, F.lit(batch_id).cast("bigint")
    )
    stored = read_buckets(spark, path, incoming.schema, touched_buckets(incoming))
    keys = incoming.select(key)
    previous = stored.join(keys, stored[key].eqNullSafe(keys[key]), "left_semi").checkpoint(eager=True)
    merged = newest_per_key(stored.unionByName(incoming), key).checkpoint(eager=True)
    winners = merged.join(keys, merged[key].eqNullSafe(keys[key]), "left_semi")
    return previous, winners, merged
