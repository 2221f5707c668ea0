"""Landed JSON read with declared types: file layouts, values that do not fit, and the count of these."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql.types import LongType, StringType, StructType

from dunning import specs
from dunning.plans import queries
from dunning.sources.declared import declared_rows, landed_records
from tests.conftest import data_dir

# Records made up for the test; text that is not JSON is marked as such.
RECORDS = [{"litige_id": 1, "client_id": 5, "facture_id": 1.0, "motif_litige": 12.5, "statut_litige": "ouvert"},
           {"litige_id": 2, "client_id": "6", "motif_litige": {"a": [1, 2]}, "facture_id": 2**64, "other": True},
           {"litige_id": 3, "client_id": 7, "motif_litige": None, "facture_id": True, "statut_litige": "accentué"}]


def _land(root, name, text, day="2024-03-01"):
    folder = os.path.join(root, "incoming", "litiges", f"eventdate={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_misfits_over_all_fetched_records(spark):
    folder, expected = data_dir("sf0.01"), {}
    for row in queries.unnest_pages(spark, folder).collect():
        types = {f.name: f.dataType for f in StructType.fromDDL(specs.FEED_COLUMNS.get(row["flux"], "")).fields} if row["flux"] in specs.FEED_COLUMNS else {}
        for name in types:
            expected.setdefault((row["flux"], name), [0, 0])
        for name, value in json.loads(row["record"]).items():
            counts = expected.setdefault((row["flux"], name), [0, 0])
            declared = types.get(name, StringType())
            whole = isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63
            fits = isinstance(declared, StringType) or (whole if isinstance(declared, LongType) else isinstance(value, dict))
            counts[0] += value is not None
            counts[1] += value is not None and not fits
    got = {(r["flux"], r["champ"]): [r["n_valeurs"], r["n_inadaptes"]] for r in queries.declared_schema_scan(spark, folder).collect()}
    assert got == expected and any(n for _, n in got.values())


def test_declared_types_are_those_of_the_feeds(spark):
    for feed, ddl in specs.FEED_COLUMNS.items():
        raw = queries.read_feed(spark, data_dir("sf0.001"), feed).drop(*specs.LANDING_COLUMNS)
        assert StructType.fromDDL(ddl).simpleString() == raw.schema.simpleString()
