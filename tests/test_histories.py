"""Invoice settlement, payments credited to reminders and contract periods, by hand and by their laws."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from dunning.operators import histories
from dunning.plans import queries
from tests.conftest import data_dir


def test_payments_are_credited_to_the_last_reminder_within_thirty_days(spark):
    # made-up reminders and payments
    reminders = spark.createDataFrame(
        [(1, 7, "2024-03-01T10:00:00", "sms", "a", 1), (2, 7, "2024-03-01T10:00:00", "mail", "a", 1),
         (3, 7, "2024-03-05T10:00:00", "sms", "a", 1), (None, 8, "2024-03-05T10:00:00", None, "a", 1), (5, 7, "hier", "fax", "a", 1)],
        "relance_id bigint, client_id bigint, date_relance string, canal string, type_relance string, niveau bigint")
    payments = spark.createDataFrame(
        [(7, "10", "2024-03-01T10:00:00"), (7, "5", "2024-03-05T09:59:59"), (7, "1", "2024-04-04T10:00:00"),
         (7, "100", "2024-04-04T10:00:01"), (7, "-3", "2024-03-06T10:00:00"), (8, "4", "2024-03-20T00:00:00"), (9, "4", "2024-03-20T00:00:00")],
        "client_id bigint, montant_paye string, date_paiement string")
    got = {r["canal"]: (r["nb_relances"], r["nb_relances_payees"], r["montant_credite"], r["taux_paiement"])
           for r in histories.reminder_payment_attribution(reminders, payments).collect()}
    assert got == {"sms": (2, 1, Decimal("1.00"), 50.0), "mail": (1, 1, Decimal("15.00"), 100.0),
                   "fax": (1, 0, Decimal("0.00"), 0.0), None: (1, 1, Decimal("4.00"), 100.0)}


def test_a_status_that_returns_starts_a_new_period(spark):
    days = [datetime(2024, 1, d, 8) for d in range(1, 6)]
    statuses = ["Actif", "actif ", "suspendu", None, "actif"]
    rows = [(1, 5 + i, s, d.date(), d) for i, (s, d) in enumerate(zip(statuses, days))]
    raw = spark.createDataFrame(rows + rows[:2] + [(None, 5, "actif", date(2024, 1, 1), days[0])],
                                "contrat_id bigint, client_id bigint, statut_contrat string, eventdate date, depot_ts timestamp_ntz")
    got = sorted(tuple(r) for r in histories.contract_status_history(raw).collect())
    assert got == [(1, 1, 6, "actif", days[0], days[2]), (1, 2, 7, "suspendu", days[2], days[3]),
                   (1, 3, 8, None, days[3], days[4]), (1, 4, 9, "actif", days[4], None)]


def test_last_periods_are_the_current_contracts(spark):
    folder = data_dir("sf0.01")
    last = queries.contract_status_history(spark, folder).where("fin is null").select("contrat_id", "client_id", "statut_contrat")
    now = queries.silver_contrats(spark, folder).where("contrat_id is not null").select("contrat_id", "client_id", "statut_contrat")
    assert last.exceptAll(now).isEmpty() and now.exceptAll(last).isEmpty()


def test_long_comments_stay_out_of_the_reminder_shuffle(spark):
    silver = queries.silver_frame(spark, data_dir("sf0.01"), "relances", "relance_id", "client_id", "resultat")
    plan = silver._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Exchange hashpartitioning(relance_id")]
    assert "commentaire" not in above and "resultat" in above
