"""Queries whose output is not stated by reference SQL: checked by round trip
against DuckDB's own JSON reading, and estimates against the exact counts."""

from __future__ import annotations

import json
from collections import Counter

from dunning.plans import queries
from tests.compare import duckdb_rows
from tests.conftest import data_dir

SUCCEEDED_RECORDS = """
WITH RECURSIVE replies AS (
    SELECT run_id, flux, page, arg_min(body, tentative) FILTER (WHERE http_status = 200) AS body
    FROM api_pages GROUP BY run_id, flux, page
),
valid AS (
    SELECT run_id, flux, page, CASE WHEN json_valid(body) THEN body END AS body FROM replies
),
ok AS (
    SELECT *, body IS NOT NULL AS parsed,
        CASE WHEN body IS NOT NULL THEN coalesce(json_extract_string(body, '$.a_page_suivante') = 'true', false) END AS has_next
    FROM valid
),
walk AS (
    SELECT run_id, flux, 1 AS page FROM (SELECT DISTINCT run_id, flux FROM api_pages)
    UNION ALL
    SELECT w.run_id, w.flux, w.page + 1 FROM walk w
    JOIN ok o ON o.run_id = w.run_id AND o.flux = w.flux AND o.page = w.page WHERE o.parsed AND o.has_next
),
reached AS (
    SELECT w.*, o.body, o.parsed, o.has_next, w.page = max(w.page) OVER (PARTITION BY w.run_id, w.flux) AS is_stop
    FROM walk w LEFT JOIN ok o USING (run_id, flux, page)
),
good AS (
    SELECT run_id, flux FROM reached GROUP BY run_id, flux
    HAVING bool_or(is_stop AND coalesce(parsed, false) AND NOT has_next)
)
SELECT r.run_id, r.flux, r.page, CAST(e.value AS VARCHAR) AS record
FROM reached r JOIN good USING (run_id, flux), json_each(json_extract(r.body, '$.donnees')) e
"""


def test_unnest_pages_records_equal_the_source_elements(spark):
    src = data_dir("sf0.01")
    ours = Counter(
        (r["run_id"], r["flux"], r["page"], json.dumps(json.loads(r["record"]), sort_keys=True))
        for r in queries.unnest_pages(spark, src).collect()
    )
    _, rows = duckdb_rows(SUCCEEDED_RECORDS, src)
    theirs = Counter((run, flux, page, json.dumps(json.loads(rec), sort_keys=True)) for run, flux, page, rec in rows)
    assert ours == theirs and sum(ours.values()) > 0


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_estimated_distinct_customers_within_five_percent(spark):
    src = data_dir("sf0.01")
    exact = {r["bucket_anciennete"]: r for r in queries.arrears_aging(spark, src).collect()}
    approx = {r["bucket_anciennete"]: r for r in queries.arrears_aging_approx(spark, src).collect()}
    assert exact.keys() == approx.keys()
    for band, row in exact.items():
        assert _within(approx[band]["nb_clients_concernes"], row["nb_clients_concernes"])
        assert approx[band]["montant_total"] == row["montant_total"] and approx[band]["nb_impayes"] == row["nb_impayes"]
    exact = {r["agence_recouvrement"]: r for r in queries.agency_performance(spark, src).collect()}
    approx = {r["agence_recouvrement"]: r for r in queries.agency_performance_approx(spark, src).collect()}
    for agency, row in exact.items():
        assert _within(approx[agency]["nb_clients"], row["nb_clients"])
        assert approx[agency]["montant_recouvre_total"] == row["montant_recouvre_total"]
