"""Landings merged into an existing silver table in any order, again, and after a stop."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from dunning.operators.silver import to_silver
from dunning.plans import late_landings
from dunning.sources import lake

TABLE, RUN_TS = "mouvements_financiers", datetime(2025, 1, 31)


def _raw(spark, *rows):
    """Made-up ledger movements (id, amount, landing month)."""
    return spark.createDataFrame([(i, 5, amount, date(2024, m, 1), datetime(2024, m, 1, 8)) for i, amount, m in rows],
                                 "mouvement_id bigint, client_id bigint, montant string, eventdate date, depot_ts timestamp_ntz")


def test_an_older_landing_that_arrives_late_replaces_nothing(spark, scratch, monkeypatch):
    first = _raw(spark, (1, "10", 5), (2, "20", 2), (3, "-1", 5), (4, "40", 2), (None, "7", 2))
    late = _raw(spark, (1, "11", 3), (2, "21", 3), (3, "31", 3), (4, "-4", 3), (5, "50", 3), (6, "-6", 3), (None, "8", 3))
    lake.silver_parquet_sink(to_silver(first, TABLE, RUN_TS), scratch, TABLE)
    late_landings.write_landing_order(first, scratch, TABLE)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # saved and noted, but not published
        patched.setattr(late_landings, "_publish", stop)
        with pytest.raises(RuntimeError):
            late_landings.merge_table(spark, scratch, TABLE, late, RUN_TS)
    lake.silver_parquet_sink(spark.createDataFrame([], to_silver(first, TABLE, RUN_TS).schema), scratch, TABLE)  # as a write that died leaves it
    for _ in range(2):
        assert late_landings.merge_table(spark, scratch, TABLE, late, RUN_TS) == (TABLE, 7, 0, 0, 0, 4)
        silver = lake.silver_parquet_scan(spark, scratch, TABLE)
        assert {r["mouvement_id"]: r["montant"] for r in silver.collect()} == {1: "10", 2: "21", 5: "50", None: "8"}
    latest = _raw(spark, (3, "33", 6), (4, "44", 1), (5, "-5", 6), (1, "12", 6))
    assert late_landings.merge_table(spark, scratch, TABLE, latest, RUN_TS) == (TABLE, 4, 1, 1, 1, 4)


def test_the_landing_order_is_found_without_shuffling_the_other_columns(spark, scratch, monkeypatch):
    kept = []
    newest = late_landings.dedup_by_key
    monkeypatch.setattr(late_landings, "dedup_by_key", lambda *args: kept.append(args[-1]) or newest(*args))
    late_landings.write_landing_order(_raw(spark, (1, "10", 5)), scratch, TABLE)
    assert kept == [["mouvement_id", *late_landings.ORDER]]
