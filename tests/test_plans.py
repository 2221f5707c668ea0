"""Plan shape: no Python in the hot path, filters and columns pushed to the scan,
newest-version selection that stays correct under any partitioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from dunning.operators import marts
from dunning.operators.silver import to_silver
from tests.conftest import data_dir

RUN = datetime(2025, 1, 31, 6, 0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed(spark, table):
    return spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet")


def test_silver_and_marts_run_without_python(spark):
    silver = to_silver(_feed(spark, "relances"), "relances", RUN)
    mart = marts.reminder_effectiveness(silver, RUN)
    for df in (silver, mart):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_allow_list_filter_reaches_the_scan(spark):
    path = f"{data_dir('sf0.01')}/impayes.parquet"
    df = spark.read.parquet(path).filter(F.col("bucket_anciennete").isin("0-30 jours", "365+ jours")).select("impaye_id")
    plan = _plan(df)
    assert "PushedFilters: [In(bucket_anciennete, [0-30 jours,365+ jours])]" in plan
    assert "ReadSchema: struct<impaye_id:bigint,bucket_anciennete:string>" in plan


def test_newest_version_is_unique_per_key_under_any_partitioning(spark):
    raw = _feed(spark, "factures")
    counts = set()
    for n in (1, 3, 17):
        silver = to_silver(raw.repartition(n), "factures", RUN)
        assert silver.groupBy("facture_id").count().filter("count > 1").count() == 0
        counts.add(tuple(sorted(r["record_id"] for r in silver.select("record_id").collect())))
    assert len(counts) == 1


def test_recovery_has_one_row_per_customer(spark):
    tables = ("debiteurs", "factures", "paiements", "impayes", "dossiers_recouvrement")
    silver = [to_silver(_feed(spark, t), t, RUN) for t in tables]
    recovery = marts.customer_recovery(*silver, RUN)
    assert recovery.count() == silver[0].count()
    assert recovery.select("id_client").distinct().count() == recovery.count()


def test_newest_version_is_combined_before_the_shuffle(spark):
    plan = _plan(to_silver(_feed(spark, "factures"), "factures", RUN))
    exchange = plan.index("Exchange hashpartitioning(facture_id")
    assert "partial_max_by" in plan[exchange:]
