"""Batch job: merge landings into silver tables that already exist, in whatever order they arrive.

A silver row does not tell when it landed, so the landing order of every key's newest
version is kept beside the table, also for keys that silver leaves out for their amount.
A landed row takes its key only if it is newer.  The merged table is saved before it
replaces the old one, so a run that stopped part-way can be repeated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning import specs
from dunning.operators.cleaning import add_lineage, is_non_negative_amount
from dunning.operators.dedup import dedup_by_key, newest_version_order
from dunning.operators.silver import LANDED_DAY, LANDED_TS, prepare_versions
from dunning.plans import gold_job, journal
from dunning.sources import lake

ORDER = [LANDED_DAY, LANDED_TS, specs.RECORD_ID]
REPORT_SCHEMA = ("table_name string, n_recues bigint, n_ajoutees bigint, n_retirees bigint, n_remplacees bigint, n_silver bigint")


def _order_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/silver_order/{table}"


def _newest(versions: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """The newest version of each key, with these columns and its landing order."""
    return dedup_by_key(versions, specs.FEED_BY_NAME[table].key, LANDED_DAY, LANDED_TS, specs.RECORD_ID, [*columns, *ORDER])


def write_landing_order(raw: DataFrame, root: str, table: str) -> None:
    """Keep the landing order of the rows that a silver table was built from."""
    versions, _ = prepare_versions(raw)
    lake.write_parquet(_newest(versions, table, [specs.FEED_BY_NAME[table].key]), _order_path(root, table))


def _publish(spark: SparkSession, root: str, table: str, saved: str) -> None:
    """Replace the silver table and its landing order by what was saved."""
    lake.silver_parquet_sink(spark.read.parquet(f"{saved}/silver"), root, table)
    lake.write_parquet(spark.read.parquet(f"{saved}/order"), _order_path(root, table))
    journal.note(spark, saved, journal.DONE)


def _without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    keys = keys.select(F.col(key).alias("_taken"))
    return rows.join(keys, rows[key].eqNullSafe(keys["_taken"]), "left_anti")


def merge_table(spark: SparkSession, root: str, table: str, landed: DataFrame, run_ts: datetime) -> tuple:
    """Merge landed raw rows into one silver table; its row of the report."""
    key, saved = specs.FEED_BY_NAME[table].key, f"{root.rstrip('/')}/_merge/{table}"
    if journal.unfinished(spark, saved):
        _publish(spark, root, table, saved)
    silver, order = lake.silver_parquet_scan(spark, root, table), spark.read.parquet(_order_path(root, table))
    versions, payload = prepare_versions(landed)
    incoming = _newest(versions, table, payload)
    so_far = order.select(F.col(key).alias("_key"), newest_version_order(*ORDER).alias("_so_far"))
    newer = F.col("_so_far").isNull() | (newest_version_order(*ORDER) > F.col("_so_far"))
    winners = incoming.join(so_far, incoming[key].eqNullSafe(so_far["_key"]), "left").where(newer).drop("_key", "_so_far")
    before = silver.select(F.col(key).alias("_key"), F.lit(True).alias("_had"))
    allowed: Column = is_non_negative_amount(F.col(specs.AMOUNT_RULE_COLUMN)) if specs.AMOUNT_RULE_COLUMN in payload else F.lit(True)
    winners = (winners.join(before, winners[key].eqNullSafe(before["_key"]), "left").drop("_key")
               .withColumns({"_had": F.coalesce("_had", F.lit(False)), "_has": allowed}))
    # written, not checkpointed: Spark then knows their size, and need not shuffle silver to drop a few keys
    lake.write_parquet(winners, f"{saved}/winners")
    winners = spark.read.schema(winners.schema).parquet(f"{saved}/winners")
    had, has = F.col("_had"), F.col("_has")
    counts = winners.agg(F.count_if(~had & has), F.count_if(had & ~has), F.count_if(had & has)).first()
    if not winners.isEmpty():
        rows = add_lineage(winners.where(has), table, run_ts).select(*silver.columns)
        lake.write_parquet(_without_keys(silver, winners, key).unionByName(rows), f"{saved}/silver")
        lake.write_parquet(_without_keys(order, winners, key).unionByName(winners.select(*order.columns)), f"{saved}/order")
        journal.note(spark, saved, journal.READY)
        _publish(spark, root, table, saved)
    n_silver = lake.read_parquet(spark, lake.silver_path(root, table), silver.schema).count()
    return table, landed.count(), *counts, n_silver


def merge_landings(spark: SparkSession, root: str, landed: Mapping[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Merge landed rows of several feeds into silver, then rebuild the marts from it.

    Returns one row per feed: table_name, n_recues (rows landed), n_ajoutees, n_retirees
    and n_remplacees (keys that silver gained, lost, or has from a landed row now) and
    n_silver.  Merging the same rows again changes nothing.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        report = list(pool.map(lambda item: merge_table(spark, root, *item, run_ts), landed.items()))
    gold_job.build_gold(spark, root, root, run_ts)
    return spark.createDataFrame(report, REPORT_SCHEMA)
