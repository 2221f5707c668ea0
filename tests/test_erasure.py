"""Customers erased from every layer, in one run and after a stop half-way."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dunning import specs
from dunning.functions.numbers import to_client_key
from dunning.operators.silver import to_silver
from dunning.plans import erasure, gold_job, queries
from dunning.plans.silver_job import parquet_feed_reader
from dunning.sources import lake
from tests.conftest import data_dir

RUN_TS = datetime(2025, 1, 31)


def test_erasure_ends_as_if_the_customers_had_never_landed(spark, scratch, monkeypatch):
    raw = {t: queries.read_feed(spark, data_dir("sf0.001"), t) for t in specs.FEED_NAMES}
    for feed, df in raw.items():
        erasure.land_by_month(df, scratch, feed)
    gold_job.refresh(spark, parquet_feed_reader(spark, scratch), scratch, RUN_TS)
    # a large account, and everybody of one month, so that a month is left without customers
    gone = raw["debiteurs"].where("client_id = 1000007 or month(eventdate) = 3").select("client_id").where("client_id is not null").distinct()
    ids = {r[0] for r in gone.collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # the months are saved and noted, but not replaced
        patched.setattr(erasure, "_replace_months", stop)
        with pytest.raises(RuntimeError):
            erasure.erase_customers(spark, scratch, scratch, gone, RUN_TS)
    erasure.erase_customers(spark, scratch, scratch, gone, RUN_TS)
    again = {r["table_name"]: r for r in erasure.erase_customers(spark, scratch, scratch, gone, RUN_TS).collect()}

    client = to_client_key(F.rtrim(F.trim("client_id"), F.lit("#@! ")))
    for feed, df in raw.items():
        left = df.where(~F.coalesce((client if feed == "impayes" else F.col("client_id")).isin(list(ids)), F.lit(False)))
        now = parquet_feed_reader(spark, scratch)(feed).select(*df.columns)
        assert left.count() == now.count() == again[feed]["n_restantes"] and again[feed]["n_supprimees"] == 0
        assert left.exceptAll(now).isEmpty()
        if feed in ("debiteurs", "impayes"):
            expected = to_silver(left, feed, RUN_TS).select(specs.RECORD_ID)
            silver = lake.silver_parquet_scan(spark, scratch, feed).select(specs.RECORD_ID)
            assert expected.exceptAll(silver).isEmpty() and expected.count() == silver.count() == again[feed]["n_silver"]
        assert spark.read.parquet(f"{scratch}/_erasure/{feed}/rows").isEmpty()
    assert lake.gold_parquet_scan(spark, scratch, specs.GOLD_RECOVERY).where(F.col("id_client").isin(list(ids))).isEmpty()


def test_a_short_list_of_customers_is_sent_to_the_rows(spark, scratch, monkeypatch):
    erasure.land_by_month(queries.read_feed(spark, data_dir("sf0.001"), "litiges"), scratch, "litiges")
    plans = []

    def look(spark, root, feed, customers):
        joined = spark.read.parquet(lake.feed_table_path(root, "litiges")).join(customers, "client_id", "left_anti")
        plans.append(joined._jdf.queryExecution().sparkPlan().toString())
        raise RuntimeError("stopped")

    monkeypatch.setattr(erasure, "_erase_from_feed", look)
    with pytest.raises(RuntimeError):
        erasure.erase_customers(spark, scratch, scratch, spark.range(10**7).where("id % 1000000 = 0").selectExpr("id AS client_id"), RUN_TS)
    assert all("BroadcastHashJoin" in p for p in plans)
