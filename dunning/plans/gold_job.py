"""Batch job: silver tables -> the seven dashboard marts, with a row-count audit.

The five marts built straight from silver are written first, concurrently;
the recovery, dispute and contract marts are then read back for the agency and
portfolio marts, so those reuse exactly this run's results without being
recomputed or held in memory.  Every mart write replaces its folder; a rerun
after a stop rebuilds every mart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dunning import specs
from dunning.operators import marts
from dunning.plans.silver_job import RawReader, build_silver, silver_schemas
from dunning.sources import lake

AUDIT_SCHEMA = "mart string, rows_written bigint"

GOLD_INPUTS = (
    "debiteurs", "factures", "paiements", "impayes", "dossiers_recouvrement", "relances", "litiges", "contrats",
)


def _write_mart(df: DataFrame, gold_root: str, mart: str) -> int:
    """Write one mart and return its row count, read back from the written files."""
    lake.gold_parquet_sink(df, gold_root, mart)
    return lake.gold_parquet_scan(df.sparkSession, gold_root, mart).count()


def build_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    run_ts: datetime,
    silver_schemas: dict | None = None,
) -> DataFrame:
    """Build all seven marts from the silver tables under ``silver_root``.

    ``silver_schemas`` lets a silver table that is absent or has no rows count as
    empty.  Returns one row per mart with the rows written.
    """
    schemas = silver_schemas or {}
    s = {t: lake.silver_parquet_scan(spark, silver_root, t, schemas.get(t)) for t in GOLD_INPUTS}
    first = {
        specs.GOLD_RECOVERY: marts.customer_recovery(
            s["debiteurs"], s["factures"], s["paiements"], s["impayes"], s["dossiers_recouvrement"], run_ts
        ),
        specs.GOLD_REMINDERS: marts.reminder_effectiveness(s["relances"], run_ts),
        specs.GOLD_DISPUTES: marts.dispute_summary(s["litiges"], run_ts),
        specs.GOLD_CONTRACTS: marts.contract_churn(s["contrats"], run_ts),
        specs.GOLD_AGING: marts.arrears_aging(s["impayes"], run_ts),
    }
    written = _write_all(first, gold_root)

    recovery_out = lake.gold_parquet_scan(spark, gold_root, specs.GOLD_RECOVERY)
    second = {
        specs.GOLD_AGENCIES: marts.agency_performance(s["dossiers_recouvrement"], recovery_out, run_ts),
        specs.GOLD_KPIS: marts.global_kpis(
            recovery_out,
            lake.gold_parquet_scan(spark, gold_root, specs.GOLD_DISPUTES),
            lake.gold_parquet_scan(spark, gold_root, specs.GOLD_CONTRACTS),
            run_ts,
        ),
    }
    written.update(_write_all(second, gold_root))
    return spark.createDataFrame(list(written.items()), AUDIT_SCHEMA)


def _write_all(frames: dict[str, DataFrame], gold_root: str) -> dict[str, int]:
    """Write independent marts concurrently; raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {m: pool.submit(_write_mart, df, gold_root, m) for m, df in frames.items()}
        return {m: f.result() for m, f in futures.items()}


def refresh(spark: SparkSession, read_raw: RawReader, lake_root: str, run_ts: datetime) -> DataFrame:
    """Full refresh: raw feeds -> silver -> gold under one root and one run_ts.

    The gold stage starts only after every silver table is written.  Returns
    the portfolio KPI row as written.
    """
    build_silver(spark, read_raw, lake_root, run_ts)
    build_gold(spark, lake_root, lake_root, run_ts, silver_schemas(read_raw, GOLD_INPUTS, run_ts))
    return lake.gold_parquet_scan(spark, lake_root, specs.GOLD_KPIS)
