"""Streaming raw feed -> silver table, upserting each new version by key.

Landed files are read as a stream.  Every micro-batch cleans its rows, keeps
the newest version of each key within the batch, and adds those to the table's
segment store, so a small batch never rewrites the store.  The silver table is the
newest version of every key over all segments, read through ``silver_view``: a
version that arrives after a newer one of its key never replaces it.
``compact_silver`` drops the replaced versions.  Progress is kept in the stream's
checkpoint, so a restart neither loses nor repeats files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dunning import specs
from dunning.operators.cleaning import add_lineage, keep_non_negative
from dunning.operators.silver import LANDED_DAY, LANDED_TS, prepare_versions
from dunning.streaming.segment_store import add_segment, compact, read_segments, segment_prefix
from dunning.streaming.version_store import newest_per_key, prepare_merge

DEFAULT_BUCKETS = 64


def store_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/silver/{table}"


def batch_versions(batch: DataFrame, table: str) -> DataFrame:
    """The newest cleaned version of each key in one micro-batch, stamped with
    the time it is written."""
    key = specs.FEED_BY_NAME[table].key
    versions, payload = prepare_versions(batch)
    newest = newest_per_key(versions.select(*payload, specs.RECORD_ID, LANDED_DAY, LANDED_TS), key)
    return add_lineage(newest, table, datetime.now(timezone.utc))


def plan_upsert(spark: SparkSession, root: str, table: str, batch: DataFrame, columns: list[str], batch_id: int, n_buckets: int):
    """Plan merging one micro-batch into a store of these payload columns: (previous, winners, merged)."""
    versions = batch_versions(batch, table).select(*columns, specs.RECORD_ID, LANDED_DAY, LANDED_TS)
    return prepare_merge(spark, store_path(root, table), versions, specs.FEED_BY_NAME[table].key, n_buckets, batch_id)


def compact_silver(spark: SparkSession, root: str, table: str) -> None:
    """Rewrite the streamed table into fewer files, without versions replaced by newer ones."""
    compact(spark, store_path(root, table), lambda rows: newest_per_key(rows, specs.FEED_BY_NAME[table].key))


def silver_view(spark: SparkSession, root: str, table: str, payload: list[str]) -> DataFrame:
    """The streamed silver table: current versions with lineage, in silver column order."""
    stored = newest_per_key(read_segments(spark, store_path(root, table)), specs.FEED_BY_NAME[table].key)
    current = keep_non_negative(stored) if table == specs.AMOUNT_RULE_TABLE else stored
    return current.select(*payload, *specs.LINEAGE_COLUMNS, specs.RECORD_ID)


def start_silver_stream(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``<root>/silver/<table>`` current from a streaming source of
    raw rows (payload plus ``eventdate`` and ``depot_ts``)."""

    stream = segment_prefix(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            add_segment(batch_versions(batch, table), store_path(root, table), f"{stream}-{batch_id}")

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of raw feed rows from Parquet landing files in ``folder``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


