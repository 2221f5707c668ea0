"""Batch job: the paged API -> landing zone -> silver tables, with a report per feed.

The job takes the fetch log of one or more runs.  Each feed that a run fetched
whole lands once for that run, whatever happened to the others; then the silver
tables of all landed feeds are rebuilt over the whole landing history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning import specs
from dunning.plans.silver_job import build_silver, json_feed_reader
from dunning.sources import bronze


def api_to_silver(attempts: DataFrame, root: str, run_ts: datetime) -> DataFrame:
    """Land the fetch log ``attempts`` under ``root`` and rebuild silver there.

    Returns one row per feed asked for: flux, nb_ok and nb_erreur (runs in which it
    was fetched whole or not), lignes (records of these runs) and lignes_silver
    (rows of its silver table).  Silver stays as it is if no feed succeeded.
    """
    spark = attempts.sparkSession
    outcomes = bronze.ingest_to_bronze(attempts, root).select("run_id", "flux", "lignes", "erreur").checkpoint(eager=True)
    report = outcomes.groupBy("flux").agg(
        F.count_if(F.col("erreur").isNull()).alias("nb_ok"), F.count_if(F.col("erreur").isNotNull()).alias("nb_erreur"),
        F.coalesce(F.sum("lignes"), F.lit(0)).cast("bigint").alias("lignes"))
    rows = {}
    if not outcomes.where("erreur is null").isEmpty():
        landed = {r["flux"] for r in bronze.landing_log(spark, root).select("flux").distinct().collect()}
        audit = build_silver(spark, json_feed_reader(spark, root), root, run_ts, [t for t in specs.FEED_NAMES if t in landed])
        rows = {r["table_name"]: r["rows_written"] for r in audit.collect()}
    written = spark.createDataFrame(list(rows.items()), "flux string, lignes_silver bigint")
    return report.join(written, "flux", "left").fillna(0, ["lignes_silver"])
