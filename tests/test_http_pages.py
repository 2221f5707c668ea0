"""The live paged-API reader against recorded replies (no server)."""

from __future__ import annotations

import http.client
import io
import json
import os
import urllib.request
from datetime import datetime

from dunning.plans.api_job import api_to_silver
from dunning.sources import api_pages
from dunning.sources.http_pages import fetch_log, follow_feed, http_get


def _record(root, feed, page, reply=None, raw=None, statuses=()):
    folder = os.path.join(root, feed)
    os.makedirs(folder, exist_ok=True)
    if reply is not None or raw is not None:
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
            fh.write(raw if raw is not None else json.dumps(reply))
    for attempt, outcome in statuses:
        with open(os.path.join(folder, f"page-{page}.attempt-{attempt}.status"), "w", encoding="utf-8") as fh:
            fh.write(outcome)


def test_page_ranges_fetched_in_parallel_resolve_like_one_walk(spark, scratch):
    api = os.path.join(scratch, "api")
    # recorded replies, made up for the test: the page count is wrong on purpose
    for page in range(1, 6):
        _record(api, "relances", page, {"page": page, "a_page_suivante": page < 5, "total_pages": 3,
                                          "donnees": [{"relance_id": page}]})
    _record(api, "relances", 6, {"page": 6, "a_page_suivante": False, "donnees": [{"relance_id": 99}]})
    walked = fetch_log(spark, f"file://{api}", ["relances"], run_id=1, delays=(0,))
    ranged = fetch_log(spark, f"file://{api}", ["relances"], run_id=2, delays=(0,), pages_per_partition=1)
    assert ranged.rdd.getNumPartitions() == 3
    for log in (walked, ranged):
        records = sorted(json.loads(r["record"])["relance_id"] for r in api_pages.unnest_pages(log).collect())
        assert records == [1, 2, 3, 4, 5]


def test_requests_have_the_callers_headers_and_no_other_parameters():
    asked = []

    def get(url, headers, timeout):
        asked.append((url, headers))
        answers = [(200, '{"a_page_suivante": "oui"}', None), (None, None, "timeout"), (429, "wait", "status 429"), (200, "[]", None)]
        return answers[len(asked) - 1]

    made = list(follow_feed(get, "https://host", "litiges", delays=(0,), headers={"X-Key": "made up"}))
    assert [(r[0], r[1], *r[3:]) for r in made] == [
        (1, 1, 200, '{"a_page_suivante": "oui"}', None), (2, 1, None, None, "timeout"), (2, 2, 429, None, "status 429"), (2, 3, 200, "[]", None)]
    assert {h["Accept"] for _, h in asked} == {"application/json"} and {h["X-Key"] for _, h in asked} == {"made up"}
    assert [u for u, _ in asked] == [f"https://host/api/data/litiges?page={p}&limite=50000" for p in (1, 2, 2, 2)]


def test_a_reply_cut_off_in_transit_is_a_failed_attempt(monkeypatch):
    class Reply(io.BytesIO):
        status = 200

    class CutOff(Reply):
        def read(self, *_):
            raise http.client.IncompleteRead(b'{"page"')

    for reply in (CutOff(), Reply(b'"\xc3')):  # cut within the body, and within a character
        monkeypatch.setattr(urllib.request, "urlopen", lambda *_, r=reply, **__: r)
        status, body, error = http_get("https://host", {}, 1)
        assert (status, body) == (None, None) and error


def test_api_to_silver_lands_each_run_once(spark, scratch):
    api = os.path.join(scratch, "api")
    # recorded replies, made up for the test
    _record(api, "litiges", 1, {"a_page_suivante": 0, "donnees": [{"litige_id": 12, "client_id": 1, "statut_litige": "ouvert"}, {"litige_id": 13, "client_id": 1}]})
    _record(api, "contrats", 1, raw='{"donnees": [{"contrat_id')
    first = fetch_log(spark, f"file://{api}", ["litiges", "contrats"], run_id=1, delays=(0,))
    _record(api, "litiges", 1, {"donnees": [{"litige_id": "12#", "client_id": "1 ", "statut_litige": "clôturé"}]})
    second = fetch_log(spark, f"file://{api}", ["litiges", "contrats"], run_id=2, delays=(0,))
    assert sorted(map(tuple, api_to_silver(first, scratch, datetime(2025, 1, 1)).collect())) == [("contrats", 0, 1, 0, 0), ("litiges", 1, 0, 2, 2)]
    for _ in range(2):  # the second time, nothing new lands
        assert sorted(map(tuple, api_to_silver(second, scratch, datetime(2025, 1, 2)).collect())) == [("contrats", 0, 1, 0, 0), ("litiges", 1, 0, 1, 2)]
    silver = spark.read.parquet(os.path.join(scratch, "silver", "litiges"))
    assert {r["litige_id"]: r["statut_litige"] for r in silver.collect()} == {"12": "clôturé", "13": None}
