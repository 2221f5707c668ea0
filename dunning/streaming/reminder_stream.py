"""Streaming per-customer reminder effectiveness, with retraction.

Each reminder counts only in its current version.  A micro-batch merges its
reminders into the version store (see ``silver_stream``), then turns every
key whose winner changed into count deltas: minus one for the replaced
version's customer and outcome, plus one for the new one.  The deltas are
added to a per-customer count state, bucketed by customer; every rewritten
bucket is stamped with the batch id, so a batch replayed after a restart is
not added twice.  ``gold_relances`` is republished from the count state.

The version store is rewritten often, so it holds only what the counts need.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dunning import specs
from dunning.functions.numbers import count_percent
from dunning.functions.tiers import reminder_tier
from dunning.operators.cleaning import run_date
from dunning.sources import lake
from dunning.streaming.silver_stream import DEFAULT_BUCKETS, plan_upsert, store_path
from dunning.streaming.version_store import BATCH, BUCKET, bucket_of, read_buckets, touched_buckets, write_buckets

VERSION_COLUMNS = ["relance_id", "client_id", "resultat"]
COUNTS = ("n_rows", "nb_relances_total", "nb_paiements_suite_relance", "nb_promesses", "nb_sans_suite", "nb_refus")
COUNTS_SCHEMA = (
    "client_id bigint, n_rows bigint, nb_relances_total bigint, nb_paiements_suite_relance bigint, "
    "nb_promesses bigint, nb_sans_suite bigint, nb_refus bigint, _batch bigint, _bucket int"
)


def counts_path(root: str) -> str:
    return f"{root.rstrip('/')}/state/reminder_counts"


def _contribution(versions: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign).cast("bigint")
    outcome = F.col("resultat")

    def flag(c: Column) -> Column:
        return F.when(c, s).otherwise(F.lit(0).cast("bigint"))

    return versions.select(
        "client_id",
        s.alias("n_rows"),
        flag(F.col("relance_id").isNotNull()).alias("nb_relances_total"),
        flag(outcome == specs.REMINDER_PAID).alias("nb_paiements_suite_relance"),
        flag(outcome == specs.REMINDER_PROMISE).alias("nb_promesses"),
        flag(outcome == specs.REMINDER_NO_FOLLOW_UP).alias("nb_sans_suite"),
        flag(outcome == specs.REMINDER_REFUSED).alias("nb_refus"),
    )


def count_deltas(previous: DataFrame, winners: DataFrame) -> DataFrame:
    """Per customer, the change in counts from replacing ``previous`` versions by
    ``winners`` (unchanged keys cancel out)."""
    changed_old = previous.join(winners.select("relance_id", specs.RECORD_ID), ["relance_id", specs.RECORD_ID], "left_anti")
    changed_new = winners.join(previous.select("relance_id", specs.RECORD_ID), ["relance_id", specs.RECORD_ID], "left_anti")
    stacked = _contribution(changed_old, -1).unionByName(_contribution(changed_new, 1))
    return stacked.groupBy("client_id").agg(*[F.sum(c).alias(c) for c in COUNTS])


def apply_deltas(spark: SparkSession, root: str, deltas: DataFrame, batch_id: int, n_buckets: int) -> None:
    """Add count deltas to the count state, skipping buckets this batch already wrote."""
    deltas = deltas.withColumn(BUCKET, bucket_of(F.col("client_id"), n_buckets)).checkpoint(eager=True)
    if deltas.isEmpty():
        return
    path = counts_path(root)
    stored = read_buckets(spark, path, lake_schema(), touched_buckets(deltas))
    done = stored.filter(F.col(BATCH) >= batch_id).select(BUCKET).distinct()
    pending = deltas.join(done, BUCKET, "left_anti")
    if pending.isEmpty():
        return
    todo = stored.join(pending.select(BUCKET).distinct(), BUCKET, "left_semi")
    zero = F.lit(0).cast("bigint")
    summed = (
        todo.select("client_id", BUCKET, *COUNTS)
        .unionByName(pending.select("client_id", BUCKET, *COUNTS))
        .groupBy("client_id", BUCKET)
        .agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in COUNTS])
        .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    )
    write_buckets(summed.checkpoint(eager=True), path)


def lake_schema() -> StructType:
    return StructType.fromDDL(COUNTS_SCHEMA)


def effectiveness_from_counts(counts: DataFrame, run_ts: datetime) -> DataFrame:
    """``gold_relances`` rows from the count state (customers with reminders only)."""
    rate = count_percent(F.col("nb_paiements_suite_relance"), F.col("nb_relances_total"))
    return counts.filter(F.col("n_rows") > 0).select(
        F.col("client_id").alias("id_client"),
        "nb_relances_total", "nb_paiements_suite_relance", "nb_promesses", "nb_sans_suite", "nb_refus",
        rate.alias("taux_efficacite_relance"),
        F.lit(run_date(run_ts)).alias("eventdate"),
        reminder_tier(rate).alias("efficacite_categorie"),
    )


def publish(spark: SparkSession, root: str, run_ts: datetime) -> None:
    counts = spark.read.schema(lake_schema()).parquet(counts_path(root))
    lake.gold_parquet_sink(effectiveness_from_counts(counts, run_ts), root, specs.GOLD_REMINDERS)


def start_reminder_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    checkpoint: str,
    run_ts: datetime,
    n_buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``<root>/gold_relances`` current from a stream of raw reminders."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Counts first, versions second: a replay then finds the old versions
        # still stored and recomputes the same deltas, which the batch stamps skip.
        previous, winners, merged = plan_upsert(spark, root, "relances", batch, VERSION_COLUMNS, batch_id, n_buckets)
        apply_deltas(spark, root, count_deltas(previous, winners), batch_id, n_buckets)
        write_buckets(merged, store_path(root, "relances"))
        publish(spark, root, run_ts)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
