"""Per-customer rollups of the silver fact tables.

Every rollup is a ``groupBy(...).agg(...)`` with partial aggregation, so a
customer holding a large share of the rows is combined on the map side before
the shuffle.  Rollups are built before any join: joining first would fan out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.functions.numbers import to_client_key, to_days, to_money


def with_customer_key(df: DataFrame, column: str = "client_id") -> DataFrame:
    """``df`` with its customer id as a bigint.

    JSON schema inference turns the whole column into text when one value is
    dirty; such text ids are read as integers (text that is not an integer
    becomes null and matches no customer), so joins on the id never depend on
    implicit casts.
    """
    if dict(df.dtypes).get(column) == "string":
        return df.withColumn(column, to_client_key(F.col(column)))
    return df


def typed_arrears(arrears: DataFrame) -> DataFrame:
    """Silver arrears with the amount as ``decimal(18,2)`` and days as int."""
    return arrears.select(
        "impaye_id",
        "client_id",
        "bucket_anciennete",
        to_money(F.col("montant_impaye")).alias("montant_impaye_num"),
        to_days(F.col("jours_retard")).alias("jours_retard_num"),
    )


def invoice_rollup(invoices: DataFrame, by: Column | str = "client_id") -> DataFrame:
    """Per customer: amount invoiced, invoice count and greatest due-date text."""
    return invoices.groupBy(by).agg(
        F.sum(to_money(F.col("montant_total"))).alias("montant_facture"),
        F.count("facture_id").alias("nb_factures"),
        F.max("date_echeance").alias("derniere_echeance"),
    )


def payment_rollup(payments: DataFrame, by: Column | str = "client_id") -> DataFrame:
    """Per customer: amount paid.  Payments are not matched to invoices."""
    return payments.groupBy(by).agg(F.sum(to_money(F.col("montant_paye"))).alias("montant_paye_total"))


def arrears_rollup(typed: DataFrame, by: Column | str = "client_id") -> DataFrame:
    """Per customer id text: amount unpaid and most days overdue, over
    ``typed_arrears`` output."""
    return typed.groupBy(by).agg(
        F.sum("montant_impaye_num").alias("montant_impaye_total"),
        F.max("jours_retard_num").alias("jours_retard_max"),
    )


def case_rollup(cases: DataFrame, by: Column | str = "client_id") -> DataFrame:
    """Per customer: debt in collection and number of collection cases."""
    return cases.groupBy(by).agg(
        F.sum(to_money(F.col("montant_total_dette"))).alias("montant_dette_total"),
        F.count("dossier_id").alias("nb_dossiers"),
    )


def status_counts(
    df: DataFrame, by: str, id_col: str, status_col: str, labels: Mapping[str, str], total: str
) -> DataFrame:
    """Per group: count of non-null ids (``total``) and one count per exact
    status label (``labels`` maps output name to label).  Other statuses count
    only in the total."""
    status = F.col(status_col)
    return df.groupBy(by).agg(
        F.count(id_col).alias(total),
        *[F.count_if(status == F.lit(label)).alias(name) for name, label in labels.items()],
    )


def arrears_by_customer_key(arrears: DataFrame) -> DataFrame:
    """Arrears rolled up by the customer id read as an integer, the form used to
    match the customer table (text ids that are not integers match nobody)."""
    typed = typed_arrears(arrears)
    return arrears_rollup(typed, to_client_key(F.col("client_id")).alias("client_id"))
