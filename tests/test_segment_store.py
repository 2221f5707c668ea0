"""The segment store: stops between any two writes, replays, and readers and writers beside a compaction."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from dunning.sources import lake
from dunning.streaming import segment_store as store


def _files(path):
    return sum(f.endswith(".parquet") for folder, _, files in os.walk(f"{path}/rows") for f in files)


def test_compaction_between_readers_writers_and_stops(spark, scratch, monkeypatch):
    def rows():
        return sorted(r["id"] for r in store.read_segments(spark, scratch, "id bigint").collect())

    def batch(i):
        return spark.range(10 * i, 10 * i + 10, numPartitions=4)

    assert rows() == []
    for i in range(3):
        store.add_segment(batch(i), scratch, f"batch-{i}")
    store.add_segment(batch(7), scratch, "batch-1")  # replayed: already there
    early_reader = store.read_segments(spark, scratch)

    write, written = lake.write_parquet, []

    def stop_before_the_commit(df, path, *args):
        if written:
            raise RuntimeError("stopped")
        written.append(path)
        write(df, path, *args)

    for job in (lambda: store.add_segment(batch(3), scratch, "batch-3"), lambda: store.compact(spark, scratch, lambda df: df)):
        with monkeypatch.context() as patched:
            patched.setattr(lake, "write_parquet", stop_before_the_commit)
            with pytest.raises(RuntimeError):
                job()
        written.clear()
        assert rows() == list(range(30))
    store.add_segment(batch(3), scratch, "batch-3")

    def meanwhile(df):
        store.add_segment(batch(4), scratch, "batch-4")
        return df

    before = _files(scratch)
    store.compact(spark, scratch, meanwhile)
    assert rows() == list(range(50)) and len(store.live_segments(spark, scratch)) == 2
    assert sorted(r["id"] for r in early_reader.collect()) == list(range(30))
    store.empty_replaced(spark, scratch)  # too early: nothing goes
    assert _files(scratch) > before
    store.empty_replaced(spark, scratch, timedelta(0))
    assert _files(scratch) < before and rows() == list(range(50))
    store.add_segment(batch(0), scratch, "batch-0")  # replayed after its segment was replaced
    assert rows() == list(range(50))
