"""Incremental maintenance of silver tables and of the recovery mart.

Parquet files cannot be updated in place, so both jobs rewrite only the
partitions that hold changed rows (dynamic partition overwrite) and leave every
other partition, with its rows and lineage, untouched.  The rows to write are
checkpointed first, which also separates reading a partition from replacing it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning import specs
from dunning.functions.numbers import to_client_key
from dunning.operators import marts
from dunning.operators.joins import skew_split_join
from dunning.operators.silver import prepare_versions, to_silver
from dunning.sources import lake

RECOVERY_INPUTS = ("debiteurs", "factures", "paiements", "impayes", "dossiers_recouvrement")


def replace_rows(result: DataFrame, touched_labels: DataFrame, path: str, partition_by: str) -> None:
    """Publish ``result`` (the whole new table) at ``path`` by rewriting only the
    partitions named in ``touched_labels``.

    When one of those partitions would end up with no rows it cannot be
    replaced partition-wise, and the whole table is rewritten instead.
    """
    label = F.col(partition_by)
    # a handful of labels: sent to every task, or else all rows of a label would be shuffled into one
    few = F.broadcast(touched_labels)
    changes = result.join(few, result[partition_by].eqNullSafe(few[partition_by]), "left_semi")
    changes = changes.checkpoint(eager=True)
    written = changes.select(label.alias("written")).distinct()
    emptied = touched_labels.join(written, touched_labels[partition_by].eqNullSafe(written["written"]), "left_anti")
    if emptied.isEmpty():
        writer = changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("compression", "snappy").partitionBy(partition_by).parquet(path)
    else:
        lake.write_parquet(result.checkpoint(eager=True), path, partition_by)


def upsert_silver(
    spark: SparkSession, silver_root: str, table: str, new_raw: DataFrame, run_ts: datetime
) -> DataFrame:
    """Merge newly landed raw rows of one feed into its silver table by key.

    A key is replaced when its newest row (after the customer filter) is among
    the new rows; a replaced ledger movement whose new winner fails the amount
    rule loses its row.  New landings are newer than everything already in
    silver, so the keys to replace are exactly the keys of the new rows.
    Only the partitions holding replaced rows, and the run's own partition,
    are rewritten.  Returns the silver table as read back.
    """
    key = specs.FEED_BY_NAME[table].key
    current = lake.silver_parquet_scan(spark, silver_root, table)
    versions, _ = prepare_versions(new_raw)
    touched = versions.select(key).distinct()
    incoming = to_silver(new_raw, table, run_ts).select(*current.columns)
    replaced = current.join(touched, current[key].eqNullSafe(touched[key]), "left_semi")
    result = current.join(touched, current[key].eqNullSafe(touched[key]), "left_anti").unionByName(incoming)
    labels = replaced.select("eventdate").unionByName(incoming.select("eventdate")).distinct()
    replace_rows(result, labels, lake.silver_path(silver_root, table), "eventdate")
    return lake.silver_parquet_scan(spark, silver_root, table).select(*current.columns)


def _customer_ids(df: DataFrame) -> DataFrame:
    client = df["client_id"]
    if dict(df.dtypes)["client_id"] == "string":
        client = to_client_key(client)
    return df.select(client.alias("client_id"))


def changed_customers(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Customers with a silver row of the recovery inputs added, removed or changed.

    Rows are compared by key and content hash; both the old and the new
    customer of a changed row are affected.
    """
    frames = []
    for table in RECOVERY_INPUTS:
        key = specs.FEED_BY_NAME[table].key
        old, new = (side[table].select(F.col(key).alias(f"{when}_key"), F.col(specs.RECORD_ID).alias(f"{when}_hash"), "client_id")
                    for when, side in (("old", before), ("new", after)))
        same = F.col("old_key").eqNullSafe(F.col("new_key")) & (F.col("old_hash") == F.col("new_hash"))
        removed = old.join(new, same, "left_anti")
        added = new.join(old, same, "left_anti")
        frames += [_customer_ids(removed), _customer_ids(added)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("client_id").isNotNull()).distinct()


def refresh_customer_recovery(
    spark: SparkSession,
    gold_root: str,
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    run_ts: datetime,
) -> DataFrame:
    """Bring the published recovery mart from the ``before`` silver state to the
    ``after`` state by recomputing only affected customers.

    New customers are added, customers gone from silver debiteurs removed, and
    only the label partitions holding affected customers are rewritten.
    Returns the mart as read back.
    """
    path = lake.gold_path(gold_root, specs.GOLD_RECOVERY)
    part = lake.GOLD_PARTITIONS[specs.GOLD_RECOVERY]
    current = lake.gold_parquet_scan(spark, gold_root, specs.GOLD_RECOVERY)
    affected = changed_customers(before, after).checkpoint(eager=True)

    def only_affected(df: DataFrame) -> DataFrame:
        client = F.col("client_id")
        keyed = df.withColumn("_cid", to_client_key(client) if dict(df.dtypes)["client_id"] == "string" else client)
        ids = affected.select(F.col("client_id").alias("_cid"))
        return skew_split_join(keyed, ids, "_cid", "left_semi").drop("_cid")

    recomputed = marts.customer_recovery(*[only_affected(after[t]) for t in RECOVERY_INPUTS], run_ts)
    affected_ids = affected.select(F.col("client_id").alias("id_client"))
    old_rows = current.join(affected_ids, "id_client", "left_semi")
    result = current.join(affected_ids, "id_client", "left_anti").unionByName(recomputed)
    labels = old_rows.select(part).unionByName(recomputed.select(part)).distinct()
    replace_rows(result, labels, path, part)
    return lake.gold_parquet_scan(spark, gold_root, specs.GOLD_RECOVERY)
