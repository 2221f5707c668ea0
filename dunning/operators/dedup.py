"""De-duplication of feed histories.

A feed is a history: a key can land on several days, twice on one day, or as an
exact repeated row.  The newest version of a key is the one with the latest
landing day, then the latest landing time, then the smallest content hash.

Both operators are aggregations, not windows: Spark combines each map task's
rows of a key before the shuffle (partial aggregation), so one very large key,
or a very large group of null keys, never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning import specs

_HEX = "0123456789abcdef"


def _descending_hash(c: Column) -> Column:
    """Map a hex hash to bytes, half as long, so that the largest mapped value is the smallest hash."""
    return F.unhex(F.translate(c, _HEX, _HEX[::-1]))


def newest_version_order(day: str, ts: str, record_id: str | None) -> Column:
    """A struct whose maximum is the newest version: latest day, latest time,
    then smallest record hash."""
    parts = [F.col(day), F.col(ts)]
    if record_id is not None:
        parts.append(_descending_hash(F.col(record_id)))
    return F.struct(*parts)


def keep_max_by(df: DataFrame, by: Sequence[str], order: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``by`` group: the row (its ``keep`` columns) with the largest
    ``order``.  Output columns are ``keep`` in their given order."""
    keep = list(df.columns if keep is None else keep)
    packed = F.struct(*[F.col(c) for c in keep])
    return (
        df.groupBy(*by)
        .agg(F.max_by(packed, order).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in keep])
    )


def dedup_by_key(
    df: DataFrame,
    key: str,
    day: str = specs.LANDING_DAY,
    ts: str = specs.LANDING_TS,
    record_id: str = specs.RECORD_ID,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the newest version of each ``key`` value; all null keys form one group.

    ``record_id`` breaks ties between rows landed at the same time; exact
    repeated rows collapse into one.
    """
    return keep_max_by(df, [key], newest_version_order(day, ts, record_id), keep)


def dedup_by_hash(
    df: DataFrame,
    record_id: str = specs.RECORD_ID,
    day: str = specs.LANDING_DAY,
    ts: str = specs.LANDING_TS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per content hash, for tables with no usable key; among rows
    sharing a hash the latest landed one is kept."""
    return keep_max_by(df, [record_id], newest_version_order(day, ts, None), keep)
