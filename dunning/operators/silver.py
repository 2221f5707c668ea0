"""Raw feed history -> silver table: one clean, current row per business key.

The steps, in order:

1. clean every string payload column (``clean_strings``);
2. drop rows whose cleaned customer id is null or a test account;
3. hash the cleaned payload into ``record_id``;
4. keep the newest version of each key (or of each hash, for keyless tables);
5. drop a winning ledger movement whose amount is not a numeral >= 0
   (its key then has no row);
6. stamp the lineage columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning import specs
from dunning.operators.cleaning import (
    add_lineage,
    clean_strings,
    drop_partition_columns,
    drop_test_clients,
    keep_non_negative,
    payload_columns,
    record_hash_column,
)
from dunning.operators.dedup import dedup_by_hash, dedup_by_key

# Internal names for the landing metadata while the silver table is built; the
# silver ``eventdate`` is the run date, not the landing day.
LANDED_DAY = "_landed_day"
LANDED_TS = "_landed_ts"


def prepare_versions(raw: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Clean the payload of raw rows, drop test customers and hash the payload.

    Returns the rows with payload, ``record_id``, the landing metadata under
    internal names and the ``carry`` columns (passed through untouched), and
    the list of payload columns.
    """
    raw = drop_partition_columns(raw)
    payload = payload_columns(raw, specs.LANDING_COLUMNS + tuple(carry))
    day = F.col(specs.LANDING_DAY) if specs.LANDING_DAY in raw.columns else F.lit(None).cast("date")
    ts = F.col(specs.LANDING_TS) if specs.LANDING_TS in raw.columns else F.lit(None).cast("timestamp")
    staged = raw.select(*payload, day.alias(LANDED_DAY), ts.alias(LANDED_TS), *carry)
    cleaned = clean_strings(staged, skip=(LANDED_DAY, LANDED_TS) + tuple(carry))
    kept = drop_test_clients(cleaned)
    hashed = kept.withColumn(specs.RECORD_ID, record_hash_column(payload))
    return hashed, payload


def current_versions(versions: DataFrame, payload: list[str], key: str | None) -> DataFrame:
    """Newest row per key (or per hash when the table has no key column), with its ``payload`` columns."""
    keep = payload + [specs.RECORD_ID]
    if key is not None and key in versions.columns:
        return dedup_by_key(versions, key, LANDED_DAY, LANDED_TS, specs.RECORD_ID, keep)
    return dedup_by_hash(versions, specs.RECORD_ID, LANDED_DAY, LANDED_TS, keep)


def to_silver(
    raw: DataFrame, table: str, run_ts: datetime, key: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Silver form of one raw feed table.

    ``key`` defaults to the feed's registered key.  Output columns: the payload
    in raw order, then ``ingested_at``, ``source``, ``table_name``,
    ``eventdate`` (run date text) and ``record_id``.  With ``columns``, only these
    of the payload are kept: long texts nobody reads then stay out of the shuffle.
    """
    if key is None and table in specs.FEED_BY_NAME:
        key = specs.FEED_BY_NAME[table].key
    versions, payload = prepare_versions(raw)
    kept = [c for c in payload if columns is None or c in columns or c == specs.AMOUNT_RULE_COLUMN]
    current = keep_non_negative(current_versions(versions, kept, key))
    stamped = add_lineage(current, table, run_ts)
    lineage = [c for c in specs.LINEAGE_COLUMNS]
    body = [c for c in payload if c not in lineage and (columns is None or c in columns)]
    return stamped.select(*body, *lineage, specs.RECORD_ID)
