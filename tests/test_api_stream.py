"""Streamed fetch attempts: what is landed and what is read again for it."""

from __future__ import annotations

from datetime import datetime

from dunning.sources import api_pages
from dunning.streaming.api_stream import ATTEMPT_SCHEMA, ingest_batch, report_path


def test_only_replies_of_feeds_to_land_are_read_again(spark, scratch, monkeypatch):
    read, unnest = [], api_pages.unnest_pages
    monkeypatch.setattr(api_pages, "unnest_pages", lambda a: read.append(sorted({r["flux"] for r in a.collect()})) or unnest(a))
    body = '{"a_page_suivante": false, "donnees": [{"id": 1}]}'  # made up for the test
    for i, feed in enumerate(["contrats", "litiges"]):
        attempt = (i, 1, feed, 1, 10, 1, datetime(2024, 6, 1), 200, body, None)
        ingest_batch(spark, scratch, spark.createDataFrame([attempt], ATTEMPT_SCHEMA), f"batch-{i}")
    assert read == [["contrats"], ["litiges"]]
    assert {r["flux"]: r["lignes"] for r in spark.read.parquet(report_path(scratch)).collect()} == {"contrats": 1, "litiges": 1}


def test_replies_are_parsed_once_to_judge_and_once_to_land(spark, scratch, monkeypatch):
    parsed, replies = [], api_pages.page_replies
    monkeypatch.setattr(api_pages, "page_replies", lambda attempts: parsed.append(1) or replies(attempts))
    body = '{"a_page_suivante": false, "donnees": [{"id": 1}]}'  # made up for the test
    attempt = (1, 1, "contrats", 1, 10, 1, datetime(2024, 6, 1), 200, body, None)
    ingest_batch(spark, scratch, spark.createDataFrame([attempt], ATTEMPT_SCHEMA), "batch-0")
    assert len(parsed) == 2
