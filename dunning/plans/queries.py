"""Ready-to-run queries over a folder of raw feed tables.

Each function takes a ``SparkSession`` and a folder holding the raw feeds as
``<feed>.parquet`` (eleven feeds plus ``api_pages``) and returns a DataFrame.
Queries that publish a table write it under a fresh run folder in the shared
checkpoint location and return it as read back, so the result is what a
dashboard reader would see.

All outputs are stamped with one fixed reporting timestamp, ``RUN_TS``, so a
rerun over the same input gives the same rows; the job functions in
``dunning.plans`` take any ``run_ts``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning import specs
from dunning.functions.text import repair_mojibake as repair_text
from dunning.operators import histories, kpi_history, marts, reports
from dunning.operators.cleaning import clean_strings as clean_string_columns
from dunning.operators.cleaning import payload_columns, record_hash_column
from dunning.operators.dedup import dedup_by_hash as dedup_hash
from dunning.operators.dedup import dedup_by_key as dedup_key
from dunning.operators.rollups import (
    arrears_rollup as arrears_rollup_op,
    case_rollup as case_rollup_op,
    invoice_rollup as invoice_rollup_op,
    payment_rollup as payment_rollup_op,
    typed_arrears as typed_arrears_op,
)
from dunning.operators.silver import to_silver
from dunning.plans import gold_job
from dunning.plans.silver_job import build_silver, parquet_feed_reader, silver_schemas
from dunning.plans.workspace import new_run_folder
from dunning.sources import api_pages, declared, lake

# Reporting timestamp stamped on every packaged query output.
RUN_TS = datetime(2025, 1, 31, 6, 0, 0, tzinfo=timezone.utc)


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw feed table of the folder."""
    return spark.read.parquet(lake.feed_table_path(folder, table))


def silver_frame(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The silver form of one feed, as a lazy DataFrame (nothing written); only the ``columns`` named, if any."""
    return to_silver(read_feed(spark, folder, table), table, RUN_TS, columns=columns or None)


def _publish_silver(spark: SparkSession, folder: str, table: str) -> DataFrame:
    root = new_run_folder(spark, f"silver-{table}")
    df = silver_frame(spark, folder, table)
    lake.silver_parquet_sink(df, root, table)
    return lake.silver_parquet_scan(spark, root, table, df.schema).select(*df.columns)


def _publish_gold(spark: SparkSession, mart: str, df: DataFrame) -> DataFrame:
    root = new_run_folder(spark, mart)
    lake.gold_parquet_sink(df, root, mart)
    return lake.gold_parquet_scan(spark, root, mart)


# ---------------------------------------------------------------- silver tables

def silver_debiteurs(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned customers."""
    return _publish_silver(spark, folder, "debiteurs")


def silver_contrats(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned contracts."""
    return _publish_silver(spark, folder, "contrats")


def silver_factures(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned invoices."""
    return _publish_silver(spark, folder, "factures")


def silver_paiements(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned payments."""
    return _publish_silver(spark, folder, "paiements")


def silver_impayes(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned arrears."""
    return _publish_silver(spark, folder, "impayes")


def silver_relances(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned payment reminders."""
    return _publish_silver(spark, folder, "relances")


def silver_dossiers_recouvrement(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned collection cases."""
    return _publish_silver(spark, folder, "dossiers_recouvrement")


def silver_litiges(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned disputes."""
    return _publish_silver(spark, folder, "litiges")


def silver_echeanciers(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned instalment plans."""
    return _publish_silver(spark, folder, "echeanciers")


def silver_mouvements_financiers(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned ledger movements with a non-negative amount."""
    return _publish_silver(spark, folder, "mouvements_financiers")


def silver_suspensions_ligne(spark: SparkSession, folder: str) -> DataFrame:
    """Current, cleaned line suspensions."""
    return _publish_silver(spark, folder, "suspensions_ligne")


# ---------------------------------------------------------------- cleaning steps

def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with all its string columns cleaned."""
    return clean_string_columns(read_feed(spark, folder, "debiteurs"))


def repair_mojibake(spark: SparkSession, folder: str) -> DataFrame:
    """Reminder comments with one round of Latin-1 misreading undone."""
    raw = read_feed(spark, folder, "relances")
    return raw.select(
        "relance_id", "depot_ts", "commentaire", repair_text(F.col("commentaire")).alias("commentaire_repare")
    )


def record_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw invoice row with the content hash of its payload."""
    raw = read_feed(spark, folder, "factures")
    return raw.select(
        "facture_id", "eventdate", "depot_ts", record_hash_column(payload_columns(raw)).alias("record_id")
    )


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed version of each invoice key, values untouched."""
    raw = read_feed(spark, folder, "factures")
    hashed = raw.withColumn("_record_id", record_hash_column(payload_columns(raw)))
    return dedup_key(hashed, "facture_id", record_id="_record_id", keep=raw.columns)


def dedup_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Line suspensions de-duplicated by cleaned content alone."""
    raw = read_feed(spark, folder, "suspensions_ligne")
    cleaned = clean_string_columns(raw)
    payload = payload_columns(cleaned)
    hashed = cleaned.withColumn(specs.RECORD_ID, record_hash_column(payload))
    return dedup_hash(hashed, keep=payload + [specs.RECORD_ID])


def typed_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned arrears with decimal amounts and integer days."""
    return typed_arrears_op(silver_frame(spark, folder, "impayes"))


# ---------------------------------------------------------------- rollups

def invoice_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: total invoiced, invoice count, latest due date."""
    return invoice_rollup_op(silver_frame(spark, folder, "factures"))


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: total paid."""
    return payment_rollup_op(silver_frame(spark, folder, "paiements"))


def arrears_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id text: total unpaid and most days overdue."""
    return arrears_rollup_op(typed_arrears_op(silver_frame(spark, folder, "impayes")))


def case_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: debt in collection and number of cases."""
    return case_rollup_op(silver_frame(spark, folder, "dossiers_recouvrement"))


# ---------------------------------------------------------------- marts

def _recovery_frame(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("debiteurs", "factures", "paiements", "impayes", "dossiers_recouvrement")
    return marts.customer_recovery(*[silver_frame(spark, folder, t) for t in tables], RUN_TS)


def customer_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer recovery mart, published as ``gold_recouvrement``."""
    return _publish_gold(spark, specs.GOLD_RECOVERY, _recovery_frame(spark, folder))


def reminder_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer reminder mart, published as ``gold_relances``."""
    df = marts.reminder_effectiveness(
        silver_frame(spark, folder, "relances", "relance_id", "client_id", "resultat"), RUN_TS)
    return _publish_gold(spark, specs.GOLD_REMINDERS, df)


def dispute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer dispute mart, published as ``gold_litiges``."""
    df = marts.dispute_summary(silver_frame(spark, folder, "litiges"), RUN_TS)
    return _publish_gold(spark, specs.GOLD_DISPUTES, df)


def contract_churn(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer contract mart, published as ``gold_contrats``."""
    df = marts.contract_churn(silver_frame(spark, folder, "contrats"), RUN_TS)
    return _publish_gold(spark, specs.GOLD_CONTRACTS, df)


def arrears_aging(spark: SparkSession, folder: str) -> DataFrame:
    """The arrears aging mart, published as ``gold_aging``."""
    df = marts.arrears_aging(silver_frame(spark, folder, "impayes"), RUN_TS)
    return _publish_gold(spark, specs.GOLD_AGING, df)


def arrears_aging_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Arrears aging with the distinct-customer count estimated."""
    return marts.arrears_aging(silver_frame(spark, folder, "impayes"), RUN_TS, approximate=True)


def case_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each collection case with its customer's recovered amount."""
    return marts.case_recoveries(silver_frame(spark, folder, "dossiers_recouvrement"), _recovery_frame(spark, folder))


def agency_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The agency mart, published as ``gold_agence_performance``."""
    df = marts.agency_performance(
        silver_frame(spark, folder, "dossiers_recouvrement"), _recovery_frame(spark, folder), RUN_TS
    )
    return _publish_gold(spark, specs.GOLD_AGENCIES, df)


def agency_performance_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Agency performance with the distinct-customer count estimated."""
    return marts.agency_performance(
        silver_frame(spark, folder, "dossiers_recouvrement"), _recovery_frame(spark, folder), RUN_TS,
        approximate=True,
    )


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row portfolio mart, published as ``gold_kpis_globaux``."""
    df = marts.global_kpis(
        _recovery_frame(spark, folder),
        marts.dispute_summary(silver_frame(spark, folder, "litiges"), RUN_TS),
        marts.contract_churn(silver_frame(spark, folder, "contrats"), RUN_TS),
        RUN_TS,
    )
    return _publish_gold(spark, specs.GOLD_KPIS, df)


def customer_dashboard_view(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per customer across the four per-customer marts."""
    return marts.customer_dashboard_view(
        _recovery_frame(spark, folder),
        marts.reminder_effectiveness(silver_frame(spark, folder, "relances", "relance_id", "client_id", "resultat"), RUN_TS),
        marts.dispute_summary(silver_frame(spark, folder, "litiges"), RUN_TS),
        marts.contract_churn(silver_frame(spark, folder, "contrats"), RUN_TS),
    )


# ---------------------------------------------------------------- batch jobs

def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all eleven feeds into silver in one run; the row-count audit."""
    root = new_run_folder(spark, "bronze-to-silver")
    return build_silver(spark, parquet_feed_reader(spark, folder), root, RUN_TS)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, then the seven marts from it; the per-mart row counts."""
    root = new_run_folder(spark, "silver-to-gold")
    read_raw = parquet_feed_reader(spark, folder)
    build_silver(spark, read_raw, root, RUN_TS, gold_job.GOLD_INPUTS)
    return gold_job.build_gold(spark, root, root, RUN_TS, silver_schemas(read_raw, gold_job.GOLD_INPUTS, RUN_TS))


def bronze_to_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the raw feeds to the dashboard; the portfolio KPI row."""
    root = new_run_folder(spark, "refresh")
    return gold_job.refresh(spark, parquet_feed_reader(spark, folder), root, RUN_TS)


# ---------------------------------------------------------------- paged API

def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "api_pages")


def paged_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The pages each feed request's scan reached."""
    return api_pages.paged_api_scan(_attempts(spark, folder))


def unnest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the succeeded feed requests."""
    return api_pages.unnest_pages(_attempts(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingestion run: status and feeds that succeeded and failed."""
    return api_pages.ingest_report(api_pages.feed_outcomes(_attempts(spark, folder)))


def bronze_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON type each field of each feed's records takes under inference."""
    return api_pages.json_field_types(api_pages.unnest_pages(_attempts(spark, folder)))


def declared_schema_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and field of the API's records, the values that do not fit the declared type."""
    return declared.type_misfits(api_pages.unnest_pages(_attempts(spark, folder)))


# ---------------------------------------------------------------- data quality

def _raw_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_feed(spark, folder, t) for t in specs.FEED_NAMES}


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and string column, how many raw values each cleaning step changes."""
    return reports.data_quality_profile(_raw_feeds(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row left out of silver, with the reason; published as a table."""
    root = new_run_folder(spark, "quarantine")
    path = f"{root}/quarantine"
    df = reports.quarantine_rejects(_raw_feeds(spark, folder))
    lake.write_parquet(df, path, "table_name")
    back = lake.read_parquet(spark, path, "cle string, eventdate date, depot_ts timestamp_ntz, raison string, table_name string")
    return back.select("table_name", "cle", "eventdate", "depot_ts", "raison")


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the keys that arrive more than once, with rows and versions."""
    return reports.duplicate_key_report(_raw_feeds(spark, folder))


def orphan_fact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact feed, cleaned rows pointing to an unknown customer."""
    return reports.orphan_fact_report({t: silver_frame(spark, folder, t, "client_id") for t in specs.FEED_NAMES})


def rejected_labels_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned age-band and agency labels that the marts reject, with counts."""
    return reports.rejected_labels_report(
        silver_frame(spark, folder, "impayes"), silver_frame(spark, folder, "dossiers_recouvrement")
    )


# ---------------------------------------------------------------- reasons and instalments

def _publish(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    path = f"{new_run_folder(spark, label)}/{label}"
    lake.write_parquet(df, path)
    return lake.read_parquet(spark, path, df.schema)


def dispute_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Disputes, customers and amounts per dispute reason."""
    return _publish(spark, "dispute_reasons", marts.dispute_reason_summary(silver_frame(spark, folder, "litiges"), RUN_TS))


def instalment_plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Instalments falling due per customer, plan status and month."""
    return _publish(spark, "instalments", marts.instalment_plan_summary(silver_frame(spark, folder, "echeanciers"), RUN_TS))


# ---------------------------------------------------------------- invoices, reminders and contracts followed up

def invoice_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What was paid on each invoice, what remains due, and how far the arrears feed disagrees."""
    return histories.invoice_settlement(
        silver_frame(spark, folder, "factures", "facture_id", "client_id", "montant_total"),
        silver_frame(spark, folder, "paiements", "facture_id", "montant_paye"),
        silver_frame(spark, folder, "impayes", "facture_id", "montant_impaye"),
    )


def reminder_payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Payments credited to the last reminder before them, per reminder channel, kind and level."""
    return histories.reminder_payment_attribution(
        silver_frame(spark, folder, "relances", "relance_id", "client_id", "date_relance", "canal", "type_relance", "niveau"),
        silver_frame(spark, folder, "paiements", "client_id", "montant_paye", "date_paiement"),
    )


def contract_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods that each contract spent in each status, by the landing history."""
    return histories.contract_status_history(read_feed(spark, folder, "contrats"))


def kpi_monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio KPI row as it stood at the end of every month since the first landing."""
    return kpi_history.kpi_monthly_history({t: read_feed(spark, folder, t) for t in kpi_history.DATED_BY})
