"""Paged-API fetch logs resolved into pages, feed outcomes and records."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from dunning.sources import api_pages

SCHEMA = ("fetch_id bigint, run_id bigint, flux string, page int, limite int, tentative int, "
          "fetched_at timestamp_ntz, http_status int, body string, erreur string")


def _body(page, has_next, records=None, total=None):
    reply = {"page": page, "a_page_suivante": has_next}
    if total is not None:
        reply["total_pages"] = total
    if records is not None:
        reply["donnees"] = records
    return json.dumps(reply)


def _log(spark, attempts):
    rows = []
    for i, (run, flux, page, tentative, status, body, error) in enumerate(attempts):
        rows.append((i, run, flux, page, 2, tentative, datetime(2024, 3, 31, 1, 0, i), status, body, error))
    return spark.createDataFrame(rows, SCHEMA)


def test_three_pages_followed_by_the_flag(spark):
    log = _log(spark, [
        (1, "factures", 1, 1, 200, _body(1, True, [{"facture_id": 1}, {"facture_id": 2}], total=9), None),
        (1, "factures", 2, 1, 200, _body(2, True, [{"facture_id": 3}]), None),
        (1, "factures", 3, 1, 200, _body(3, False, [{"facture_id": 4}], total=1), None),
        (1, "factures", 4, 1, 200, _body(4, False, [{"facture_id": 99}]), None),
    ])
    records = api_pages.unnest_pages(log).collect()
    assert sorted(json.loads(r["record"])["facture_id"] for r in records) == [1, 2, 3, 4]
    outcome = api_pages.feed_outcomes(log).collect()[0]
    assert (outcome["lignes"], outcome["erreur"], outcome["statut"]) == (4, None, "OK")


def test_page_without_records_and_retries(spark):
    log = _log(spark, [
        (1, "contrats", 1, 1, 200, _body(1, True), None),
        (1, "contrats", 2, 1, None, None, "timeout"),
        (1, "contrats", 2, 2, None, None, "timeout"),
        (1, "contrats", 2, 3, 200, _body(2, False, [{"contrat_id": 7}]), None),
    ])
    pages = {r["page"]: r for r in api_pages.paged_api_scan(log).collect()}
    assert (pages[1]["n_records"], pages[1]["has_next"], pages[1]["ok"]) == (0, True, True)
    assert (pages[2]["attempts"], pages[2]["n_records"], pages[2]["ok"]) == (3, 1, True)
    assert api_pages.feed_outcomes(log).collect()[0]["lignes"] == 1


def test_invalid_json_fails_the_feed_and_the_run_is_partial(spark):
    log = _log(spark, [
        (1, "litiges", 1, 1, 200, _body(1, True, [{"litige_id": 1}]), None),
        (1, "litiges", 2, 1, 200, '{"page": 2, "donn', None),  # a truncated reply, made up for the test
        (1, "paiements", 1, 1, 200, _body(1, False, [{"paiement_id": 1}]), None),
    ])
    outcomes = {r["flux"]: r for r in api_pages.feed_outcomes(log).collect()}
    assert outcomes["litiges"]["lignes"] is None and "not a JSON object" in outcomes["litiges"]["erreur"]
    assert outcomes["paiements"]["lignes"] == 1
    assert {r["statut"] for r in outcomes.values()} == {"PARTIEL"}
    assert {r["flux"] for r in api_pages.unnest_pages(log).collect()} == {"paiements"}
    report = api_pages.ingest_report(api_pages.feed_outcomes(log)).collect()[0]
    assert (report["statut"], report["nb_tables_ok"], report["nb_tables_erreur"], report["lignes_total"]) == ("PARTIEL", 1, 1, 1)


def test_missing_page_and_failed_run(spark):
    log = _log(spark, [
        (1, "relances", 1, 1, 200, _body(1, True, [{"relance_id": 1}]), None),
        (2, "relances", 1, 1, 502, None, "HTTP 502 : Bad Gateway"),
        (2, "relances", 1, 2, 502, None, "HTTP 502 : Bad Gateway"),
        (2, "relances", 1, 3, 502, None, "HTTP 502 : Bad Gateway"),
    ])
    scan = {(r["run_id"], r["page"]): r for r in api_pages.paged_api_scan(log).collect()}
    assert scan[(1, 2)]["attempts"] == 0 and scan[(1, 2)]["ok"] is False
    outcomes = {r["run_id"]: r for r in api_pages.feed_outcomes(log).collect()}
    assert outcomes[1]["statut"] == "ERREUR" and outcomes[2]["statut"] == "ERREUR"
    assert outcomes[2]["erreur"] == "page 1: HTTP 502 : Bad Gateway"


def test_json_field_types(spark):
    records = spark.createDataFrame(
        [("f", '{"a": 1, "b": 1.5, "c": "x", "d": null, "e": true}'),
         ("f", '{"a": 2, "b": 2, "c": 3, "d": null, "e": false, "g": {"z": 1}}')],
        "flux string, record string",
    )
    types = {r["field"]: (r["json_type"], r["n_non_null"], r["n_text"]) for r in api_pages.json_field_types(records).collect()}
    assert types == {"a": ("bigint", 2, 0), "b": ("double", 2, 0), "c": ("string", 2, 1), "d": ("string", 0, 0),
                     "e": ("boolean", 2, 0), "g": ("struct", 1, 0)}


def test_replies_of_every_shape(spark):
    # replies made up for the test, with what they say: (another page follows, number of records), or None if not a JSON object
    replies = {
        ' {"a_page_suivante": true, "donnees": [{"a": 1.0}, null]}\n': (True, 2),
        '{"a_page_suivante": "oui"}': (True, None), '{"a_page_suivante": 2.5}': (True, None), '{"a_page_suivante": "0"}': (True, None),
        '{"a_page_suivante": ""}': (False, None), '{"a_page_suivante": 0}': (False, None), '{"a_page_suivante": 0.0}': (False, None),
        '{"a_page_suivante": []}': (False, None), '{"a_page_suivante": {}}': (False, None), '{"a_page_suivante": null}': (False, None),
        '{"a_page_suivante": "false"}': (True, None), '{"a_page_suivante": [0]}': (True, None), "{}": (False, None),
        '{"donnees": {"a": 1}, "a_page_suivante": true}': (True, None), '{"donnees": [{"a": 1}': None, '{"donnees": []} and more': None,
        '[{"a_page_suivante": true}]': None, "null": None, "": None, "{'a_page_suivante': true}": None, None: None,
    }
    df = spark.createDataFrame([(b,) for b in replies], "body string").select("body", api_pages.parsed_reply(F.col("body")).alias("p"))
    got = {r["body"]: r["p"] and (r["p"]["has_next"], None if r["p"]["records"] is None else len(r["p"]["records"])) for r in df.collect()}
    assert got == replies


def test_numbers_keep_their_kind_and_replies_may_be_large(spark):
    log = _log(spark, [(1, "factures", 1, 1, 200, '{"donnees": [{"a": 1.0, "b": 1}]}', None)])
    records = api_pages.unnest_pages(log)
    assert [r["record"] for r in records.collect()] == ['{"a":1.0,"b":1}']
    assert {r["field"]: r["json_type"] for r in api_pages.json_field_types(records).collect()} == {"a": "double", "b": "bigint"}
    record = F.concat(F.lit('{"x":"'), F.repeat(F.col("id").cast("string"), 1000), F.lit('"}'))
    body = F.concat(F.lit('{"donnees":['), F.array_join(F.array_repeat(record, 136_000), ","), F.lit("]}"))
    assert spark.range(1).select(F.size(api_pages.parsed_reply(body)["records"])).first()[0] == 136_000
