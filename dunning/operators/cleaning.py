"""DataFrame operators that clean, hash and stamp raw feed rows.

They work on a table of any schema: string handling is driven by the schema,
and every step is a single projection or filter that Catalyst can fuse.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dunning import specs
from dunning.functions.numbers import is_non_negative_amount
from dunning.functions.text import clean_stages, is_categorical


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns of a DataFrame."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(
    df: DataFrame,
    fragments: Iterable[str] = specs.CATEGORICAL_NAME_FRAGMENTS,
    skip: Iterable[str] = (),
) -> DataFrame:
    """Clean every top-level string column of ``df`` in one projection.

    Other columns, including struct fields, pass through unchanged, and the
    column order is kept.  ``skip`` names string columns to leave as they are.
    """
    fragments = tuple(fragments)
    skipped = set(skip)
    strings = [n for n in string_columns(df) if n not in skipped]
    stages = {n: clean_stages(lower=is_categorical(n, fragments)) for n in strings}
    # One projection per stage: a stage that reads its input twice then reads
    # a computed column instead of recomputing the earlier stages.
    for step in range(max((len(s) for s in stages.values()), default=0)):
        df = df.select(
            *[
                stages[name][step](F.col(name)).alias(name)
                if name in stages and step < len(stages[name])
                else F.col(name)
                for name in df.columns
            ]
        )
    return df


def payload_columns(df: DataFrame, exclude: Iterable[str] = specs.LANDING_COLUMNS) -> list[str]:
    """All columns of ``df`` but the excluded ones (landing metadata by default)."""
    excluded = set(exclude)
    return [c for c in df.columns if c not in excluded]


def record_hash_column(columns: Sequence[str]) -> Column:
    """MD5 hex of the values as text, in alphabetical column order, joined by
    ``'||'`` with nulls skipped; ``'no_data'`` when there are no columns."""
    if not columns:
        return F.lit("no_data")
    ordered = sorted(columns)
    return F.md5(F.concat_ws("||", *[F.col(c).cast("string") for c in ordered]))


def drop_test_clients(
    df: DataFrame, column: str = specs.CUSTOMER_KEY, test_ids: Iterable[str] = specs.TEST_CLIENT_IDS
) -> DataFrame:
    """Drop rows whose customer id is null or, as text, a test account id.

    Tables without the column are returned unchanged.
    """
    if column not in df.columns:
        return df
    as_text = F.col(column).cast("string")
    return df.filter(as_text.isNotNull() & ~as_text.isin(list(test_ids)))


def keep_allowed(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose column is exactly one of ``values`` (case-sensitive)."""
    return df.filter(F.col(column).isin(list(values)))


def keep_non_negative(df: DataFrame, column: str = specs.AMOUNT_RULE_COLUMN) -> DataFrame:
    """Keep rows whose amount text is a numeral of value >= 0, if the column exists."""
    if column not in df.columns:
        return df
    return df.filter(is_non_negative_amount(F.col(column)))


def run_date(run_ts: datetime) -> str:
    """The UTC date of a run timestamp as ``yyyy-MM-dd`` text."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d")


def run_ts_literal(run_ts: datetime) -> Column:
    """The run timestamp as a Spark timestamp literal (naive values are UTC)."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return F.lit(run_ts).cast("timestamp")


def add_lineage(df: DataFrame, table: str, run_ts: datetime, source: str = specs.SOURCE_LABEL) -> DataFrame:
    """Stamp rows with ``ingested_at``, ``source``, ``table_name`` and the run
    date as text ``eventdate``, replacing payload columns of those names."""
    return df.withColumns(
        {
            "ingested_at": run_ts_literal(run_ts),
            "source": F.lit(source),
            "table_name": F.lit(table),
            "eventdate": F.lit(run_date(run_ts)),
        }
    )


def drop_partition_columns(df: DataFrame, names: Iterable[str] = ("year", "month", "day")) -> DataFrame:
    """Drop folder-derived partition columns, unless no column would remain."""
    names = [n for n in names if n in df.columns]
    if len(names) == len(df.columns):
        return df
    return df.drop(*names)
