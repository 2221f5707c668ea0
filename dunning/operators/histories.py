"""Follow-up over time: invoices against payments, payments after reminders, contract status periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning import specs
from dunning.functions.numbers import count_percent, to_money
from dunning.operators.dedup import keep_max_by, newest_version_order
from dunning.operators.silver import LANDED_DAY, LANDED_TS, prepare_versions

#: How long after a reminder a payment is still credited to it.
CREDIT_DAYS = 30


def invoice_settlement(invoices: DataFrame, payments: DataFrame, arrears: DataFrame) -> DataFrame:
    """One row per invoice: invoiced, paid, still due, in arrears, and arrears less what is due.

    Payments and arrears are rolled up per invoice before they are joined; those
    without an invoice id, or with an unknown one, count nowhere.
    """
    paid = payments.where("facture_id is not null").groupBy("facture_id").agg(
        F.count("*").alias("nb"), F.sum(to_money(F.col("montant_paye"))).alias("paye"))
    unpaid = arrears.where("facture_id is not null").groupBy("facture_id").agg(
        F.sum(to_money(F.col("montant_impaye"))).cast("decimal(28,2)").alias("montant_impaye"))
    billed = invoices.select("facture_id", "client_id", to_money(F.col("montant_total")).alias("montant_facture"))
    return (
        billed.join(paid, "facture_id", "left").join(unpaid, "facture_id", "left")
        .withColumn("montant_paye", F.coalesce("paye", F.lit(0)).cast("decimal(28,2)"))
        .withColumn("reste_a_payer", (F.col("montant_facture") - F.col("montant_paye")).cast("decimal(29,2)"))
        .select("facture_id", "client_id", "montant_facture", F.coalesce("nb", F.lit(0)).cast("bigint").alias("nb_paiements"),
                "montant_paye", "reste_a_payer", "montant_impaye",
                (F.col("montant_impaye") - F.col("reste_a_payer")).cast("decimal(30,2)").alias("ecart"))
    )


def _instant(text: Column) -> Column:
    """A time written as yyyy-MM-ddTHH:mm:ss; null for anything else."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"), text.try_cast("timestamp_ntz"))


def reminder_payment_attribution(reminders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per reminder channel, kind and level: reminders, those followed by a payment, and the amount credited.

    A payment is credited to its customer's last reminder before it, within
    CREDIT_DAYS.  The last reminder is first looked for on the day of the payment,
    then among the last reminders of the days before, so that no task has to order
    all reminders of a large customer.
    """
    kinds = ["canal", "type_relance", "niveau"]
    sent = reminders.select("client_id", _instant(F.col("date_relance")).alias("at"), "relance_id", *kinds).where("at is not null")
    sent = sent.select("client_id", "at", F.struct("at", "relance_id", *kinds).alias("reminder"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    paid = payments.select("client_id", _instant(F.col("date_paiement")).alias("at"), to_money(F.col("montant_paye")).alias("amount"))
    events = sent.unionByName(paid.where("at is not null and amount > 0"), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("client_id", "day").orderBy("at", F.col("amount").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("client_id", "day").agg(F.max("reminder").alias("last")).select(
        "client_id", "day", F.max("last").over(days_before).alias("earlier"))
    credited = (
        events.withColumn("same_day", F.max("reminder").over(so_far)).where("amount is not null")
        .join(earlier, ["client_id", "day"])
        .select("at", "amount", F.coalesce("same_day", "earlier").alias("reminder"))
        .where(F.col("reminder.at") >= F.col("at") - F.make_dt_interval(F.lit(CREDIT_DAYS)))
        .groupBy("reminder").agg(F.sum("amount").alias("credit"))
        .select(*[F.col("reminder")[k].alias(k) for k in kinds], F.lit(0).alias("sent"), F.lit(1).alias("paid"), "credit")
    )
    every = reminders.select(*kinds, F.lit(1).alias("sent"), F.lit(0).alias("paid"), F.lit(0).cast("decimal(28,2)").alias("credit"))
    return every.unionByName(credited).groupBy(*kinds).agg(
        F.sum("sent").alias("nb_relances"), F.sum("paid").alias("nb_relances_payees"),
        F.sum("credit").cast("decimal(28,2)").alias("montant_credite"),
    ).withColumn("taux_paiement", count_percent(F.col("nb_relances_payees"), F.col("nb_relances")))


def contract_status_history(raw: DataFrame) -> DataFrame:
    """One row per contract and period with an unchanged status, from its landing to that of the next.

    Rows landed at the same time count once.  What is ordered per contract is
    therefore at most one row per landing.
    """
    versions, _ = prepare_versions(raw)
    landing = ["contrat_id", LANDED_DAY, LANDED_TS]
    single = keep_max_by(versions.where("contrat_id is not null"), landing,
                         newest_version_order(LANDED_DAY, LANDED_TS, specs.RECORD_ID), [*landing, "client_id", "statut_contrat"])
    in_order = Window.partitionBy("contrat_id").orderBy(LANDED_DAY, LANDED_TS)
    before = F.lag(F.struct("statut_contrat")).over(in_order)
    starts = before.isNull() | ~before["statut_contrat"].eqNullSafe(F.col("statut_contrat"))
    when = F.struct(LANDED_DAY, LANDED_TS)
    periods = (
        single.withColumn("starts", starts.cast("bigint")).withColumn("no_periode", F.sum("starts").over(in_order))
        .groupBy("contrat_id", "no_periode").agg(
            F.max_by("client_id", when).alias("client_id"), F.first("statut_contrat").alias("statut_contrat"),
            F.min(when)[LANDED_TS].alias("debut"))
    )
    return periods.withColumn("fin", F.lead("debut").over(Window.partitionBy("contrat_id").orderBy("no_periode")))
