"""The portfolio KPI row as it stood at every month end, from the landing history.

Recomputing the marts once per month would read the whole history each time.
Instead every version of a record is valid from the month it landed in until the
month its successor landed in, and counts as two changes: its values are added in
the first and taken back in the second.  Changes are summed per customer and
month, running sums give each customer's state at each month end, and the changes
of these states add up to the portfolio.  The history is read once, however many
months it spans.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning import specs
from dunning.functions.numbers import safe_percent, to_days, to_money
from dunning.functions.tiers import contract_status, risk_tier
from dunning.operators.dedup import keep_max_by, newest_version_order
from dunning.operators.rollups import with_customer_key
from dunning.operators.silver import LANDED_DAY, LANDED_TS, prepare_versions

#: The feeds whose records the KPI row is made of, and those whose landings date its history.
INPUTS = ("debiteurs", "factures", "paiements", "impayes", "litiges", "contrats")
DATED_BY = (*INPUTS, "dossiers_recouvrement")


def _measures() -> dict[str, dict[str, Column]]:
    """What one record of each feed adds to its customer."""
    tier = risk_tier(to_days(F.col("jours_retard")))
    one = F.lit(1)
    return {
        "debiteurs": {"known": one},
        "factures": {"due": to_money(F.col("montant_total"))},
        "paiements": {"paid": to_money(F.col("montant_paye"))},
        "impayes": {"critical": F.when(tier == "CRITIQUE", 1), "high": F.when(tier == "ELEVE", 1)},
        "litiges": {"open": F.when(F.col("statut_litige") == specs.DISPUTE_OPEN, 1)},
        "contrats": {"contracts": one, "active": F.when(F.col("statut_contrat") == specs.CONTRACT_ACTIVE, 1),
                     "suspended": F.when(F.col("statut_contrat") == specs.CONTRACT_SUSPENDED, 1)},
    }


MONEY = ("due", "paid")
COUNTS = ("known", "critical", "high", "open", "contracts", "active", "suspended")


def monthly_changes(raw: DataFrame, table: str) -> DataFrame:
    """(client_id, month, one column per measure): what changed for each customer in each month.

    The version of a key that counts at a month's end is the newest one landed by
    then, so of the versions landed within a month only the newest matters.
    """
    key = specs.FEED_BY_NAME[table].key
    measures = _measures()[table]
    versions, _ = prepare_versions(raw)
    versions = with_customer_key(versions.withColumn("month", F.trunc(LANDED_DAY, "month")).withColumns(measures))
    kept = list(dict.fromkeys([key, "month", specs.CUSTOMER_KEY, *measures]))
    newest = keep_max_by(versions, [key, "month"], newest_version_order(LANDED_DAY, LANDED_TS, specs.RECORD_ID), kept)
    replaced = newest.withColumn("replaced", F.lead("month").over(Window.partitionBy(key).orderBy("month")))
    both = replaced.withColumn("change", F.explode(F.array(
        F.struct(F.col("month").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))))
    return (both.where("change.at is not null and client_id is not null")
            .groupBy("client_id", F.col("change.at").alias("month"))
            .agg(*[F.sum(F.col(m) * F.col("change.sign")).cast("decimal(38,2)" if m in MONEY else "bigint").alias(m) for m in measures]))


def _months(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every month from the first landing to the last."""
    spans = [feeds[t].agg(F.min(specs.LANDING_DAY).alias("first"), F.max(specs.LANDING_DAY).alias("last")) for t in DATED_BY]
    span = reduce(DataFrame.unionByName, spans).agg(F.trunc(F.min("first"), "month").alias("first"), F.trunc(F.max("last"), "month").alias("last"))
    return span.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))


def kpi_monthly_history(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per calendar month: the portfolio KPIs over all that had landed by its last day.

    ``feeds`` are the raw feeds of ``DATED_BY`` by name.  Amounts and risk counts are
    null as long as no customer had landed, as in the KPI mart.
    """
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [monthly_changes(feeds[t], t) for t in INPUTS])
    per_month = changes.groupBy("client_id", "month").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in (*MONEY, *COUNTS)])
    by_month = Window.partitionBy("client_id").orderBy("month")
    so_far = per_month.select("client_id", "month", *[F.sum(m).over(by_month).alias(m) for m in (*MONEY, *COUNTS)])
    known = F.col("known") > 0
    churned = (F.col("contracts") > 0) & (contract_status(F.col("active"), F.col("suspended")) == "CLIENT_CHURN")
    states = {
        "nb_clients_total": F.col("known"),
        "montant_du_total": F.when(known, F.col("due")).otherwise(0),
        "montant_recouvre_total": F.when(known, F.col("paid")).otherwise(0),
        "nb_clients_critique": (known & (F.col("critical") > 0)).cast("bigint"),
        "nb_clients_eleve": (known & (F.col("critical") == 0) & (F.col("high") > 0)).cast("bigint"),
        "nb_litiges_ouverts_total": F.col("open"),
        "nb_clients_churn": churned.cast("bigint"),
    }
    state = so_far.select("client_id", "month", *[c.alias(n) for n, c in states.items()])
    moved = state.select("month", *[(F.col(n) - F.lag(n, 1, 0).over(by_month)).alias(n) for n in states]).groupBy("month").agg(
        *[F.sum(n).alias(n) for n in states])
    # one row per month from here on
    to_date = Window.orderBy("month")
    totals = _months(feeds).join(moved, "month", "left").select("month", *[
        F.coalesce(F.sum(n).over(to_date), F.lit(0)).cast("decimal(38,2)" if n.startswith("montant") else "bigint").alias(n) for n in states])
    due, paid = F.col("montant_du_total"), F.col("montant_recouvre_total")
    with_customers = ("montant_du_total", "montant_recouvre_total", "nb_clients_critique", "nb_clients_eleve")
    return totals.select(
        F.last_day("month").cast("string").alias("eventdate"),
        *[F.when(F.col("nb_clients_total") > 0, F.col(n)).alias(n) if n in with_customers else F.col(n) for n in states],
        safe_percent(paid, due).alias("taux_recouvrement_global"))
