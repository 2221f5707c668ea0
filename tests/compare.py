"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = (
    "debiteurs", "contrats", "factures", "paiements", "impayes", "relances", "dossiers_recouvrement",
    "litiges", "echeanciers", "mouvements_financiers", "suspensions_ligne", "api_pages",
)


def canon(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, folder: str, tables=FEED_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, ignore=()):
    """Assert a Spark DataFrame and a DuckDB statement give the same multiset."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, folder)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    keep = [i for i, n in enumerate(s_names) if n not in set(ignore)]
    s = Counter(tuple(canon(r[i]) for i in keep) for r in s_rows)
    d = Counter(tuple(canon(r[i]) for i in keep) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, (
        f"{sum(s.values())} vs {sum(d.values())} rows; only in Spark: {only_s}; only in reference: {only_d}"
    )
