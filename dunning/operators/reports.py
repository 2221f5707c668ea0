"""Data-quality reports over the raw feeds and their silver forms.

They answer where the source data is dirty (``data_quality_profile``), what
the cleaning job left out and why (``quarantine_rejects``), which keys arrive
more than once (``duplicate_key_report``), which facts point to unknown
customers (``orphan_fact_report``) and which labels the marts reject
(``rejected_labels_report``).  Every report aggregates before it joins, so a
large customer, key or group of copies is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dunning import specs
from dunning.functions.numbers import is_non_negative_amount, to_client_key
from dunning.functions.text import (
    clean_text,
    collapse_spaces,
    is_categorical,
    nullify_placeholders,
    repair_mojibake,
    strip_junk_suffix,
    trim_spaces,
)
from dunning.operators.cleaning import payload_columns
from dunning.operators.dedup import keep_max_by
from dunning.operators.silver import LANDED_DAY, LANDED_TS, prepare_versions


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _changed(before: Column, after: Column) -> Column:
    return before.isNotNull() & ~before.eqNullSafe(after)


def column_profile(raw: DataFrame, table: str) -> DataFrame:
    """Per string column of one raw table: how many values each cleaning step changes."""
    strings = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    metrics = []
    for name in strings:
        v0 = F.col(name)
        v1 = repair_mojibake(v0)
        v2 = trim_spaces(v1)
        v3 = strip_junk_suffix(v2)
        v4 = nullify_placeholders(v3)
        v5 = collapse_spaces(v4)
        lowered = F.count_if(_changed(v5, F.lower(v5))) if is_categorical(name) else F.lit(0).cast("bigint")
        metrics.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count(v0).alias("n_non_null"),
                F.count_if(_changed(v0, v1)).alias("n_mojibake"),
                F.count_if(_changed(v1, v2)).alias("n_trimmed"),
                F.count_if(_changed(v2, v3)).alias("n_junk_suffix"),
                F.count_if(v3.isNotNull() & v4.isNull()).alias("n_disguised_null"),
                F.count_if(_changed(v4, v5)).alias("n_spaces_collapsed"),
                lowered.alias("n_lowercased"),
            )
        )
    return raw.agg(F.array(*metrics).alias("m")).select(F.inline("m"))


def data_quality_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and string column, counts of values changed by each cleaning step.

    Each table is profiled in one pass with a single global aggregation.
    """
    return _union([column_profile(df, name) for name, df in raw_tables.items()])


def duplicate_keys(raw: DataFrame, table: str, key: str) -> DataFrame:
    """Keys of one raw table seen in more than one row, with their versions."""
    payload = payload_columns(raw)
    return (
        raw.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*payload)).alias("n_versions"),
            F.min(specs.LANDING_DAY).alias("first_eventdate"),
            F.max(specs.LANDING_DAY).alias("last_eventdate"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("cle"),
            "n_rows", "n_versions", "first_eventdate", "last_eventdate",
        )
    )


def duplicate_key_report(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed, the keys that arrive more than once in the raw history."""
    return _union([duplicate_keys(df, t, specs.FEED_BY_NAME[t].key) for t, df in raw_tables.items()])


def orphan_facts(silver: DataFrame, table: str, customer_ids: DataFrame) -> DataFrame:
    """Rows and customers of one silver table whose client_id is not a known customer.

    Facts are first counted per client_id, so the join with the customer ids
    has one row per distinct id on each side.
    """
    per_id = silver.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    key = to_client_key(F.col("client_id")) if isinstance(
        silver.schema["client_id"].dataType, StringType
    ) else F.col("client_id")
    matched = per_id.withColumn("_key", key).join(
        customer_ids.select(F.col("client_id").alias("_key"), F.lit(True).alias("_known")), "_key", "left"
    )
    orphan = F.col("_known").isNull()
    return matched.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("n_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0).cast("bigint")).alias("n_orphan_rows"),
        F.count(F.when(orphan, F.col("client_id"))).alias("n_orphan_clients"),
    )


def orphan_fact_report(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact feed, cleaned rows pointing to a customer missing from debiteurs."""
    customers = silver_tables[specs.CUSTOMER_TABLE].select("client_id").distinct()
    return _union(
        [orphan_facts(df, t, customers) for t, df in silver_tables.items() if t != specs.CUSTOMER_TABLE]
    )


def rejected_labels_report(silver_arrears: DataFrame, silver_cases: DataFrame) -> DataFrame:
    """Counts of cleaned age-band and agency labels outside the marts' allow-lists."""

    def rejected(df: DataFrame, table: str, column: str, allowed) -> DataFrame:
        c = F.col(column)
        return (
            df.filter(c.isNull() | ~c.isin(list(allowed)))
            .groupBy(c.alias("valeur"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "valeur", "n_rows")
        )

    return rejected(silver_arrears, "impayes", "bucket_anciennete", specs.VALID_AGE_BANDS).unionByName(
        rejected(silver_cases, "dossiers_recouvrement", "agence_recouvrement", specs.VALID_AGENCIES)
    )


# ---------------------------------------------------------------- quarantine

ROW_ID = "_row_id"


def with_row_ids(raw: DataFrame) -> DataFrame:
    """Give every raw row a stable identity.

    For file scans this is the file and the row's position in it, which stay
    the same when a lost task is recomputed.  Other inputs get a generated id,
    checkpointed so that every later use sees the same ids.
    """
    try:
        return raw.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(ROW_ID))
    except AnalysisException:
        with_id = raw.select(
            "*", F.struct(F.lit(""), F.monotonically_increasing_id()).alias(ROW_ID)
        )
        return with_id.checkpoint(eager=True)


def cleaned_client_flag(df: DataFrame) -> Column:
    """True when a row's cleaned customer id is null or a test account id."""
    if specs.CUSTOMER_KEY not in df.columns:
        return F.lit(False)
    client = F.col(specs.CUSTOMER_KEY)
    if isinstance(df.schema[specs.CUSTOMER_KEY].dataType, StringType):
        client = clean_text(client)
    as_text = client.cast("string")
    return as_text.isNull() | as_text.isin(list(specs.TEST_CLIENT_IDS))


def quarantined_rows(raw: DataFrame, table: str) -> DataFrame:
    """Every raw row of one feed left out of its silver table, with the reason.

    'test_or_null_client': the cleaned customer id is null or a test account;
    'superseded': another row (or an exact repeat of it) won its key;
    'negative_amount': the winning ledger movement fails the amount rule.

    The winner of each key is chosen by an aggregation (newest version, then
    the row identity as the last tie-break), and rows are matched to winners
    on their unique row identity, so no key or group of copies is ever
    gathered in one task.
    """
    key = specs.FEED_BY_NAME[table].key
    identified = with_row_ids(raw)
    rows = identified.select(
        ROW_ID,
        F.col(key).cast("string").alias("cle"),
        specs.LANDING_DAY,
        specs.LANDING_TS,
        cleaned_client_flag(identified).alias("_test_client"),
    )
    versions, _ = prepare_versions(identified, carry=(ROW_ID,))
    amount_ok = (
        is_non_negative_amount(F.col(specs.AMOUNT_RULE_COLUMN))
        if table == specs.AMOUNT_RULE_TABLE
        else F.lit(True)
    )
    order = F.struct(
        F.col(LANDED_DAY),
        F.col(LANDED_TS),
        F.translate(F.col(specs.RECORD_ID), "0123456789abcdef", "fedcba9876543210"),
        F.col(ROW_ID),
    )
    winners = keep_max_by(versions.withColumn("_amount_ok", amount_ok), [key], order, [ROW_ID, "_amount_ok"])
    judged = rows.join(winners.withColumn("_won", F.lit(True)), ROW_ID, "left")
    reason = (
        F.when(F.col("_test_client"), "test_or_null_client")
        .when(F.col("_won").isNull(), "superseded")
        .when(~F.col("_amount_ok"), "negative_amount")
    )
    return judged.select(
        F.lit(table).alias("table_name"), "cle", specs.LANDING_DAY, specs.LANDING_TS, reason.alias("raison")
    ).filter(F.col("raison").isNotNull())


def quarantine_rejects(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row that the cleaning job leaves out of silver, with the reason."""
    return _union([quarantined_rows(df, t) for t, df in raw_tables.items()])
