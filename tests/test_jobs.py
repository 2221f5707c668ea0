"""Batch jobs and incremental maintenance on small hand-made inputs."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from dunning.plans.incremental import replace_rows, upsert_silver
from dunning.plans.silver_job import build_silver
from dunning.sources import lake
from dunning.streaming.version_store import newest_per_key

RUN = datetime(2025, 1, 31, 6, 0)
SCHEMA = "litige_id bigint, client_id bigint, statut_litige string, eventdate date, depot_ts timestamp_ntz"


def _disputes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_feed_is_skipped_and_missing_feed_stops(spark, scratch):
    feeds = {
        "litiges": _disputes(spark, [(1, 5, "ouvert", date(2024, 1, 1), datetime(2024, 1, 1))]),
        "contrats": spark.createDataFrame([], "contrat_id bigint, client_id bigint, eventdate date, depot_ts timestamp_ntz"),
    }

    def read(table):
        if table not in feeds:
            raise FileNotFoundError(table)
        return feeds[table]

    audit = build_silver(spark, read, scratch, RUN, ["litiges", "contrats"]).collect()
    assert [(r["table_name"], r["rows_read"], r["rows_written"]) for r in audit] == [("litiges", 1, 1)]
    with pytest.raises(FileNotFoundError):
        build_silver(spark, read, scratch, RUN, ["litiges", "paiements", "contrats"])
    assert lake.silver_parquet_scan(spark, scratch, "litiges").count() == 1


def test_upsert_replaces_only_keys_of_the_new_landing(spark, scratch):
    from dunning.operators.silver import to_silver

    first = _disputes(spark, [(1, 5, "ouvert", date(2024, 1, 1), datetime(2024, 1, 1)),
                              (2, 6, "ouvert", date(2024, 1, 1), datetime(2024, 1, 1))])
    lake.silver_parquet_sink(to_silver(first, "litiges", datetime(2024, 6, 1)), scratch, "litiges")
    second = _disputes(spark, [(2, 6, "clôturé", date(2024, 7, 1), datetime(2024, 7, 1)),
                               (3, 9999999, "ouvert", date(2024, 7, 1), datetime(2024, 7, 1))])
    out = {r["litige_id"]: r for r in upsert_silver(spark, scratch, "litiges", second, RUN).collect()}
    assert set(out) == {1, 2}
    assert (out[1]["statut_litige"], out[1]["eventdate"]) == ("ouvert", "2024-06-01")
    assert (out[2]["statut_litige"], out[2]["eventdate"]) == ("clôturé", "2025-01-31")


def test_newest_version_merge_is_order_free_and_idempotent(spark):
    cols = "k bigint, v string, _landed_day date, _landed_ts timestamp_ntz, record_id string"
    a = spark.createDataFrame([(1, "old", date(2024, 1, 1), datetime(2024, 1, 1), "bb")], cols)
    b = spark.createDataFrame([(1, "new", date(2024, 2, 1), datetime(2024, 2, 1), "aa")], cols)
    one = newest_per_key(newest_per_key(a.unionByName(b), "k").unionByName(b), "k").collect()
    two = newest_per_key(b.unionByName(a), "k").collect()
    assert [r["v"] for r in one] == [r["v"] for r in two] == ["new"]


def test_silver_from_the_json_landing_zone(spark, scratch):
    from dunning.plans.silver_job import json_feed_reader

    folder = os.path.join(scratch, "incoming", "litiges", "eventdate=2024-03-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"litige_id": 1, "client_id": 5, "statut_litige": " OUVERT#"}\n')
        fh.write('{"litige_id": 1, "client_id": 5, "statut_litige": "en cours"}\n')
        fh.write('{"litige_id": 2, "client_id": 6, "statut_\n')  # a broken line, made up for the test
    audit = build_silver(spark, json_feed_reader(spark, scratch), scratch, RUN, ["litiges"]).collect()
    assert [(r["rows_read"], r["rows_corrupt"], r["rows_written"]) for r in audit] == [(3, 1, 1)]
    row = lake.silver_parquet_scan(spark, scratch, "litiges").collect()[0]
    assert row["litige_id"] == 1 and row["statut_litige"] in {"ouvert", "en cours"}


def _attempt(spark, feeds):
    body = '{"page": 1, "a_page_suivante": false, "donnees": [{"x": 1}]}'
    rows = [(i, 1, f, 1, 2, 1, datetime(2024, 3, 31, 1), 200, body, None) for i, f in enumerate(feeds)]
    return spark.createDataFrame(rows, "fetch_id bigint, run_id bigint, flux string, page int, limite int, tentative int, "
                                       "fetched_at timestamp_ntz, http_status int, body string, erreur string")


def test_a_feed_of_test_accounts_only_is_written_empty(spark, scratch):
    raw = _disputes(spark, [(1, 9999999, "ouvert", date(2024, 1, 1), datetime(2024, 1, 1))])
    audit = build_silver(spark, lambda table: raw, scratch, RUN, ["litiges"]).collect()
    assert [(r["rows_read"], r["rows_written"]) for r in audit] == [(1, 0)]


def test_an_unchanged_row_without_a_key_changes_no_customer(spark):
    from dunning.plans.incremental import RECOVERY_INPUTS, changed_customers
    from dunning import specs

    side = {t: spark.createDataFrame([(None, "h", 5)], f"{specs.FEED_BY_NAME[t].key} bigint, record_id string, client_id bigint")
            if t != "debiteurs" else spark.createDataFrame([(5, "h")], "client_id bigint, record_id string")
            for t in RECOVERY_INPUTS}
    assert changed_customers(side, side).count() == 0


def test_replaced_partitions_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id", "string(date_add(date'2024-10-01', int(id % 2))) AS eventdate")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        replace_rows(rows, rows.select("eventdate").distinct(), f"{scratch}/table", "eventdate")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    written = spark.read.parquet(f"{scratch}/table")
    assert written.count() == 4000 and len(written.inputFiles()) == 8
