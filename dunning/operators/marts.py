"""The seven dashboard marts built from the silver tables, and two views on them.

Each mart takes silver DataFrames and the run timestamp and returns the mart's
rows in their published column order.  Joins are all on ``client_id``; every
fact table is rolled up to one row per customer before it is joined, so the
joins are one-to-one and the shuffles are shared by key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning import specs
from dunning.functions.numbers import count_percent, safe_percent, to_money
from dunning.functions.tiers import active_dispute_flag, contract_status, reminder_tier, risk_tier
from dunning.operators.cleaning import keep_allowed, run_date, run_ts_literal
from dunning.operators.joins import skew_split_join
from dunning.operators.rollups import (
    arrears_rollup,
    case_rollup,
    invoice_rollup,
    payment_rollup,
    status_counts,
    typed_arrears,
    with_customer_key,
)

def _run_day(run_ts: datetime):
    return F.lit(run_date(run_ts))


def customer_recovery(
    customers: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    arrears: DataFrame,
    cases: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """``gold_recouvrement``: one row per customer with invoiced, paid, unpaid and
    case-debt totals, latest due date, recovery rate and a risk tier.

    Facts of customers missing from the customer table are left out; measures
    of customers with no facts are 0 (the due date stays null).
    """
    typed = with_customer_key(typed_arrears(arrears)).filter(F.col("client_id").isNotNull())
    base = with_customer_key(customers).select("client_id", "nom", "prenom", "segment", "statut_client", "score_risque")
    joined = (
        base.join(invoice_rollup(with_customer_key(invoices)), "client_id", "left")
        .join(payment_rollup(with_customer_key(payments)), "client_id", "left")
        .join(arrears_rollup(typed), "client_id", "left")
        .join(case_rollup(with_customer_key(cases)), "client_id", "left")
    )
    zero = F.lit(0)
    due = F.coalesce(F.col("montant_facture"), zero.cast("decimal(28,2)"))
    paid = F.coalesce(F.col("montant_paye_total"), zero.cast("decimal(28,2)"))
    worst = F.coalesce(F.col("jours_retard_max"), zero.cast("int"))
    return joined.select(
        F.col("client_id").alias("id_client"),
        F.col("nom").alias("nom_client"),
        "prenom",
        F.col("segment").alias("categorie_client"),
        F.col("statut_client").alias("statut_recouvrement"),
        "score_risque",
        due.alias("montant_du"),
        F.coalesce(F.col("nb_factures"), zero.cast("bigint")).alias("nb_factures"),
        F.col("derniere_echeance").alias("date_echeance"),
        paid.alias("montant_recouvre"),
        F.coalesce(F.col("montant_impaye_total"), zero.cast("decimal(28,2)")).alias("montant_impaye_total"),
        worst.alias("jours_retard_max"),
        F.coalesce(F.col("montant_dette_total"), zero.cast("decimal(28,2)")).alias("montant_dette_total"),
        F.coalesce(F.col("nb_dossiers"), zero.cast("bigint")).alias("nb_dossiers"),
        safe_percent(paid, due).alias("taux_recouvrement"),
        risk_tier(worst).alias("niveau_risque_calcule"),
        _run_day(run_ts).alias("eventdate"),
    )


def reminder_effectiveness(reminders: DataFrame, run_ts: datetime) -> DataFrame:
    """``gold_relances``: per customer with reminders, counts per exact outcome,
    the share followed by a payment and an effectiveness tier."""
    counts = status_counts(
        with_customer_key(reminders),
        "client_id",
        "relance_id",
        "resultat",
        {
            "nb_paiements_suite_relance": specs.REMINDER_PAID,
            "nb_promesses": specs.REMINDER_PROMISE,
            "nb_sans_suite": specs.REMINDER_NO_FOLLOW_UP,
            "nb_refus": specs.REMINDER_REFUSED,
        },
        "nb_relances_total",
    )
    rate = count_percent(F.col("nb_paiements_suite_relance"), F.col("nb_relances_total"))
    return counts.select(
        F.col("client_id").alias("id_client"),
        "nb_relances_total",
        "nb_paiements_suite_relance",
        "nb_promesses",
        "nb_sans_suite",
        "nb_refus",
        rate.alias("taux_efficacite_relance"),
        _run_day(run_ts).alias("eventdate"),
        reminder_tier(rate).alias("efficacite_categorie"),
    )


def dispute_summary(disputes: DataFrame, run_ts: datetime) -> DataFrame:
    """``gold_litiges``: per customer with disputes, counts per exact status and
    an active-dispute flag.  Customers unknown to the customer table stay."""
    counts = status_counts(
        with_customer_key(disputes),
        "client_id",
        "litige_id",
        "statut_litige",
        {
            "nb_litiges_ouverts": specs.DISPUTE_OPEN,
            "nb_litiges_en_cours": specs.DISPUTE_ONGOING,
            "nb_litiges_clotures": specs.DISPUTE_CLOSED,
        },
        "nb_litiges_total",
    )
    return counts.select(
        F.col("client_id").alias("id_client"),
        "nb_litiges_total",
        "nb_litiges_ouverts",
        "nb_litiges_en_cours",
        "nb_litiges_clotures",
        _run_day(run_ts).alias("eventdate"),
        active_dispute_flag(F.col("nb_litiges_ouverts"), F.col("nb_litiges_en_cours")).alias("a_litige_actif"),
    )


def contract_churn(contracts: DataFrame, run_ts: datetime) -> DataFrame:
    """``gold_contrats``: per customer with contracts, counts per exact status and
    an overall status; customers whose statuses are all other values churned."""
    counts = status_counts(
        with_customer_key(contracts),
        "client_id",
        "contrat_id",
        "statut_contrat",
        {
            "nb_contrats_actifs": specs.CONTRACT_ACTIVE,
            "nb_contrats_resilies": specs.CONTRACT_TERMINATED,
            "nb_contrats_suspendus": specs.CONTRACT_SUSPENDED,
        },
        "nb_contrats_total",
    )
    return counts.select(
        F.col("client_id").alias("id_client"),
        "nb_contrats_total",
        "nb_contrats_actifs",
        "nb_contrats_resilies",
        "nb_contrats_suspendus",
        contract_status(F.col("nb_contrats_actifs"), F.col("nb_contrats_suspendus")).alias("statut_global"),
        _run_day(run_ts).alias("eventdate"),
    )


def arrears_aging(arrears: DataFrame, run_ts: datetime, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """``gold_aging``: per valid age band, arrears count, amount unpaid and the
    number of distinct customer id texts (estimated when ``approximate``).

    The band label is trusted as sent, even when the days disagree.
    """
    typed = keep_allowed(typed_arrears(arrears), "bucket_anciennete", specs.VALID_AGE_BANDS)
    customers = (
        F.approx_count_distinct("client_id", rsd) if approximate else F.count_distinct("client_id")
    ).alias("nb_clients_concernes")
    return typed.groupBy("bucket_anciennete").agg(
        F.count("impaye_id").alias("nb_impayes"),
        F.sum("montant_impaye_num").alias("montant_total"),
        customers,
    ).select(
        "bucket_anciennete", "nb_impayes", "montant_total", "nb_clients_concernes",
        _run_day(run_ts).alias("eventdate"),
    )


def case_recoveries(cases: DataFrame, recovery: DataFrame) -> DataFrame:
    """Each collection case with its customer's total recovered amount (0 when the
    customer has no recovery row); a customer's amount repeats on each case.

    The recovery side has one row per customer, so a customer holding many of
    the cases is joined against a broadcast copy of its row (``skew_split_join``).
    """
    recovered = recovery.select(F.col("id_client").alias("client_id"), "montant_recouvre")
    typed = with_customer_key(cases).select(
        "dossier_id", "client_id", "agence_recouvrement",
        to_money(F.col("montant_total_dette")).alias("montant_total_dette_num"),
    )
    return skew_split_join(typed, recovered, "client_id", "left").select(
        "dossier_id", "client_id", "agence_recouvrement", "montant_total_dette_num",
        F.coalesce(F.col("montant_recouvre"), F.lit(0).cast("decimal(28,2)")).alias("montant_recouvre"),
    )


def agency_performance(
    cases: DataFrame, recovery: DataFrame, run_ts: datetime, approximate: bool = False, rsd: float = 0.01
) -> DataFrame:
    """``gold_agence_performance``: per valid agency, cases, debt, the recovery of
    its customers (counted once per case, and in every agency holding one),
    distinct customers and the recovery rate.

    Cases are first rolled up per (agency, customer), so the join with the
    per-customer recovery is one-to-one and a customer with many cases adds one
    row, not many, to the join.
    """
    valid = keep_allowed(with_customer_key(cases), "agence_recouvrement", specs.VALID_AGENCIES)
    per_customer = valid.groupBy("agence_recouvrement", "client_id").agg(
        F.count("dossier_id").alias("n_cases"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(to_money(F.col("montant_total_dette"))).alias("debt"),
    )
    recovered = recovery.select(F.col("id_client").alias("client_id"), "montant_recouvre")
    joined = per_customer.join(recovered, "client_id", "left")
    recovered_per_pair = F.coalesce(F.col("montant_recouvre"), F.lit(0).cast("decimal(28,2)")) * F.col(
        "n_rows"
    ).cast("decimal(20,0)")
    customers = (
        F.approx_count_distinct("client_id", rsd) if approximate else F.count("client_id")
    ).alias("nb_clients")
    agg = joined.groupBy("agence_recouvrement").agg(
        F.sum("n_cases").cast("bigint").alias("nb_dossiers"),
        F.sum("debt").cast("decimal(28,2)").alias("montant_dette_total"),
        F.sum(recovered_per_pair).cast("decimal(38,2)").alias("montant_recouvre_total"),
        customers,
    )
    return agg.select(
        "agence_recouvrement", "nb_dossiers", "montant_dette_total", "montant_recouvre_total", "nb_clients",
        safe_percent(F.col("montant_recouvre_total"), F.col("montant_dette_total")).alias(
            "taux_recouvrement_agence"
        ),
        _run_day(run_ts).alias("eventdate"),
    )


def global_kpis(recovery: DataFrame, disputes: DataFrame, contracts: DataFrame, run_ts: datetime) -> DataFrame:
    """``gold_kpis_globaux``: exactly one portfolio row.

    The three marts are stacked into one narrow table and reduced by a single
    global aggregation, so no join is needed.  Amounts and risk counts cover
    known customers only (null when there are none); open disputes and churn
    include customers unknown to the customer table.
    """
    nul_money = F.lit(None).cast("decimal(28,2)")
    nul_int = F.lit(None).cast("bigint")
    from_recovery = recovery.select(
        F.lit(1).cast("bigint").alias("is_customer"),
        F.col("montant_du").alias("du"),
        F.col("montant_recouvre").alias("paid"),
        F.when(F.col("niveau_risque_calcule") == "CRITIQUE", 1).otherwise(0).cast("bigint").alias("critical"),
        F.when(F.col("niveau_risque_calcule") == "ELEVE", 1).otherwise(0).cast("bigint").alias("high"),
        nul_int.alias("open_disputes"),
        nul_int.alias("churned"),
    )
    from_disputes = disputes.select(
        nul_int.alias("is_customer"), nul_money.alias("du"), nul_money.alias("paid"),
        nul_int.alias("critical"), nul_int.alias("high"),
        F.col("nb_litiges_ouverts").cast("bigint").alias("open_disputes"), nul_int.alias("churned"),
    )
    from_contracts = contracts.select(
        nul_int.alias("is_customer"), nul_money.alias("du"), nul_money.alias("paid"),
        nul_int.alias("critical"), nul_int.alias("high"), nul_int.alias("open_disputes"),
        F.when(F.col("statut_global") == "CLIENT_CHURN", 1).otherwise(0).cast("bigint").alias("churned"),
    )
    stacked = from_recovery.unionByName(from_disputes).unionByName(from_contracts)
    totals = stacked.agg(
        F.count("is_customer").alias("nb_clients_total"),
        F.sum("du").cast("decimal(38,2)").alias("montant_du_total"),
        F.sum("paid").cast("decimal(38,2)").alias("montant_recouvre_total"),
        F.sum("critical").alias("nb_clients_critique"),
        F.sum("high").alias("nb_clients_eleve"),
        F.coalesce(F.sum("open_disputes"), F.lit(0).cast("bigint")).alias("nb_litiges_ouverts_total"),
        F.coalesce(F.sum("churned"), F.lit(0).cast("bigint")).alias("nb_clients_churn"),
    )
    return totals.select(
        "nb_clients_total", "montant_du_total", "montant_recouvre_total", "nb_clients_critique",
        "nb_clients_eleve", "nb_litiges_ouverts_total", "nb_clients_churn",
        safe_percent(
            F.coalesce(F.col("montant_recouvre_total"), F.lit(0)), F.coalesce(F.col("montant_du_total"), F.lit(0))
        ).alias("taux_recouvrement_global"),
        _run_day(run_ts).alias("eventdate"),
        run_ts_literal(run_ts).alias("date_generation"),
    )


def customer_dashboard_view(
    recovery: DataFrame, reminders: DataFrame, disputes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """One wide row per customer of the recovery mart with its reminder, dispute
    and contract figures (null where a mart has no row for the customer)."""
    return (
        recovery.select("id_client", "niveau_risque_calcule", "montant_du", "montant_recouvre", "taux_recouvrement")
        .join(reminders.select("id_client", "nb_relances_total", "efficacite_categorie"), "id_client", "left")
        .join(disputes.select("id_client", "nb_litiges_total", "a_litige_actif"), "id_client", "left")
        .join(contracts.select("id_client", "nb_contrats_total", "statut_global"), "id_client", "left")
    )


def dispute_reason_summary(disputes: DataFrame, run_ts: datetime) -> DataFrame:
    """Per dispute reason, as written: disputes by status, customers concerned and amounts disputed.

    A missing reason is a reason of its own.  The total counts disputes with an id.  Amounts are null where no dispute
    has a readable one.
    """
    status, amount = F.col("statut_litige"), to_money(F.col("montant_conteste"))
    active = status.isin(specs.DISPUTE_OPEN, specs.DISPUTE_ONGOING)
    return with_customer_key(disputes).groupBy("motif_litige").agg(
        F.count("litige_id").alias("nb_litiges_total"),
        F.count_if(status == specs.DISPUTE_OPEN).alias("nb_litiges_ouverts"),
        F.count_if(status == specs.DISPUTE_ONGOING).alias("nb_litiges_en_cours"),
        F.count_if(status == specs.DISPUTE_CLOSED).alias("nb_litiges_clotures"),
        F.count_distinct("client_id").alias("nb_clients"),
        F.sum(amount).cast("decimal(28,2)").alias("montant_conteste_total"),
        F.sum(F.when(active, amount)).cast("decimal(28,2)").alias("montant_conteste_actif"),
    ).withColumn("eventdate", _run_day(run_ts))


def _due_dates() -> Column:
    """The dates on which a plan's instalments fall due; null if the plan does not say."""
    text = F.col("date_premiere_echeance")
    day = (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
           .when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_timestamp(text, F.lit("dd/MM/yyyy")))).cast("date")
    numbers = F.when((F.col("nb_echeances") > 0) & day.isNotNull(), F.sequence(F.lit(0), F.col("nb_echeances").cast("int") - 1))
    every = F.lower("periodicite")
    return (F.when(every == "mensuelle", F.transform(numbers, lambda i: F.add_months(day, i)))
            .when(every == "trimestrielle", F.transform(numbers, lambda i: F.add_months(day, i * 3)))
            .when(every == "hebdomadaire", F.transform(numbers, lambda i: F.date_add(day, i * 7))))


def instalment_plan_summary(plans: DataFrame, run_ts: datetime) -> DataFrame:
    """Per customer, plan status and calendar month: plans with an instalment due, instalments and their sum.

    Plans whose dates cannot be told count under a null month, without instalments.
    """
    group = ["client_id", "statut_echeancier", "mois"]
    due = with_customer_key(plans).select(
        "client_id", "statut_echeancier", "echeancier_id", to_money(F.col("montant_echeance")).alias("montant"),
        F.explode_outer(_due_dates()).alias("jour"),
    ).withColumn("mois", F.date_format("jour", "yyyy-MM"))
    per_plan = due.groupBy(*group, "echeancier_id").agg(
        F.count("jour").alias("nb_echeances"), F.sum(F.when(F.col("jour").isNotNull(), F.col("montant"))).alias("montant_du"))
    return per_plan.groupBy(*group).agg(
        F.count("*").alias("nb_echeanciers"), F.sum("nb_echeances").alias("nb_echeances"),
        F.sum("montant_du").cast("decimal(28,2)").alias("montant_du"),
    ).withColumnRenamed("client_id", "id_client").withColumn("eventdate", _run_day(run_ts))
