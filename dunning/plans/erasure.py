"""Batch job: erase customers from the raw landings, the silver tables and the marts.

Raw feeds are Parquet tables partitioned by landing month.  Only the months that
hold rows of an erased customer are rewritten.  Their remaining rows are first saved
beside the table and noted in a journal; only then are the months replaced.  A run
that stops at any point is repaired by running it again: months noted but perhaps
not replaced are replaced from the saved rows.  Landings have to wait until then.

A silver row can hide an older version that belonged to somebody else, so the silver
tables of the feeds that lost rows are built anew, and so are the marts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning import specs
from dunning.operators.cleaning import clean_strings
from dunning.operators.rollups import with_customer_key
from dunning.plans import gold_job, journal
from dunning.plans.silver_job import parquet_feed_reader, silver_schemas, silver_table
from dunning.plans.workspace import new_run_folder
from dunning.sources import lake

LANDING_MONTH = "month"
REPORT_SCHEMA = "table_name string, n_supprimees bigint, n_restantes bigint, n_silver bigint"


def land_by_month(raw: DataFrame, root: str, feed: str) -> None:
    """Write a raw feed as :func:`erase_customers` expects it."""
    month = F.date_format(specs.LANDING_DAY, "yyyy-MM")
    lake.write_parquet(raw.withColumn(LANDING_MONTH, month), lake.feed_table_path(root, feed), LANDING_MONTH)


def _saved(root: str, feed: str) -> str:
    return f"{root}/_erasure/{feed}"


def _replace_months(spark: SparkSession, root: str, feed: str) -> None:
    """Replace months of a raw feed by their saved remaining rows; a month without any becomes an empty file."""
    path, saved = lake.feed_table_path(root, feed), _saved(root, feed)
    months = [r[0] for r in spark.read.schema(f"{LANDING_MONTH} string").parquet(f"{saved}/months").collect()]
    rows = spark.read.schema(spark.read.parquet(f"{saved}/rows").schema).parquet(f"{saved}/rows")
    left = {r[0] for r in rows.select(LANDING_MONTH).distinct().collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDING_MONTH).parquet(path)
    for month in sorted(set(months) - left):
        rows.drop(LANDING_MONTH).limit(0).write.mode("overwrite").parquet(f"{path}/{LANDING_MONTH}={month}")


def _erase_from_feed(spark: SparkSession, root: str, feed: str, customers: DataFrame) -> tuple[int, int, bool]:
    """Erase the customers' rows from one raw feed: (rows erased, rows left, whether silver must follow)."""
    unfinished = journal.unfinished(spark, _saved(root, feed))
    if unfinished:
        _replace_months(spark, root, feed)
    path, saved = lake.feed_table_path(root, feed), _saved(root, feed)
    raw = spark.read.parquet(path).withColumn(LANDING_MONTH, F.col(LANDING_MONTH).cast("string"))
    keyed = with_customer_key(clean_strings(raw.withColumn("_client", F.col(specs.CUSTOMER_KEY)), skip=raw.columns), "_client")
    ids = customers.select(F.col(specs.CUSTOMER_KEY).alias("_client"))
    per_month = keyed.join(ids.withColumn("_erased", F.lit(1)), "_client", "left").groupBy(LANDING_MONTH).agg(
        F.count("*").alias("rows"), F.count("_erased").alias("erased")).collect()
    erased, rows = sum(m["erased"] for m in per_month), sum(m["rows"] for m in per_month)
    if erased:
        months = [m[LANDING_MONTH] for m in per_month if m["erased"]]
        kept = keyed.where(F.col(LANDING_MONTH).isin(months)).join(ids, "_client", "left_anti").select(*raw.columns)
        kept.write.mode("overwrite").parquet(f"{saved}/rows")
        spark.createDataFrame([(m,) for m in months], f"{LANDING_MONTH} string").write.mode("overwrite").parquet(f"{saved}/months")
        if not unfinished:
            journal.note(spark, saved, journal.READY)
        _replace_months(spark, root, feed)
    return erased, rows - erased, bool(erased) or unfinished


def _finish(spark: SparkSession, root: str, feed: str) -> None:
    """Note that all layers are done, and leave no copy of the saved rows: they may be erased next time."""
    journal.note(spark, _saved(root, feed), journal.DONE)
    rows = f"{_saved(root, feed)}/rows"
    spark.createDataFrame([], spark.read.parquet(rows).schema).write.mode("overwrite").parquet(rows)


def erase_customers(spark: SparkSession, raw_root: str, lake_root: str, customers: DataFrame, run_ts: datetime) -> DataFrame:
    """Erase the ``client_id`` values of ``customers`` from all layers.

    Rows of any version and feed go whose customer id, cleaned and read as an
    integer, is listed.  Returns one row per feed: table_name, n_supprimees (raw rows
    erased), n_restantes (raw rows left) and n_silver (rows of its silver table).
    Running it again erases nothing.
    """
    # written, not checkpointed: Spark then knows the size of the list, and need not shuffle whole feeds for a short one
    listed = new_run_folder(spark, "customers-to-erase")
    customers.select(specs.CUSTOMER_KEY).where(F.col(specs.CUSTOMER_KEY).isNotNull()).distinct().write.parquet(listed)
    customers = spark.read.parquet(listed)
    read_raw = parquet_feed_reader(spark, raw_root)

    def erase(feed: str) -> tuple[str, int, int, int, bool]:
        erased, left, changed = _erase_from_feed(spark, raw_root, feed, customers)
        if changed:
            in_silver = silver_table(read_raw(feed), feed, run_ts, lake_root)["rows_written"]
        else:
            in_silver = lake.read_parquet(spark, lake.silver_path(lake_root, feed), f"{specs.RECORD_ID} string").count()
        return feed, erased, left, in_silver, changed

    with ThreadPoolExecutor(max_workers=4) as pool:
        done = list(pool.map(erase, specs.FEED_NAMES))
    changed = [feed for feed, *_, is_changed in done if is_changed]
    if changed:
        gold_job.build_gold(spark, lake_root, lake_root, run_ts, silver_schemas(read_raw, gold_job.GOLD_INPUTS, run_ts))
    for feed in changed:
        _finish(spark, raw_root, feed)
    return spark.createDataFrame([row[:4] for row in done], REPORT_SCHEMA)
