"""The seven marts on a small hand-made portfolio, and the tier thresholds."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from dunning.operators import marts

RUN = datetime(2025, 1, 31, 6, 0)


@pytest.fixture(scope="module")
def portfolio(spark):
    customers = spark.createDataFrame(
        [(1, "A", "a", "particulier", "actif", 10), (2, "B", "b", "entreprise", "actif", 20),
         (3, "C", "c", "particulier", "suspendu", None)],
        "client_id bigint, nom string, prenom string, segment string, statut_client string, score_risque bigint",
    )
    invoices = spark.createDataFrame(
        [(11, 1, "100.00", "2024-01-31"), (12, 1, "200.00", "2024-03-31"), (13, 2, "50.00", "2024-02-15"),
         (14, 9, "999.00", "2024-01-01")],
        "facture_id bigint, client_id bigint, montant_total string, date_echeance string",
    )
    payments = spark.createDataFrame([(21, 1, "100.00"), (22, 2, "75.00")], "paiement_id bigint, client_id bigint, montant_paye string")
    arrears = spark.createDataFrame(
        [(31, "1", "200.00", "361", "181-365 jours"), (32, "2", "10.00", "30", "inconnu")],
        "impaye_id bigint, client_id string, montant_impaye string, jours_retard string, bucket_anciennete string",
    )
    cases = spark.createDataFrame(
        [(41, 1, "150.00", "Interne"), (42, 1, "50.00", "Interne"), (43, 9, "40.00", "Agence Alpha"), (44, 2, "10.00", "interne")],
        "dossier_id bigint, client_id bigint, montant_total_dette string, agence_recouvrement string",
    )
    reminders = spark.createDataFrame(
        [(51, 1, "paiement effectue"), (52, 1, "refus"), (53, 2, "Paiement effectue")],
        "relance_id bigint, client_id bigint, resultat string",
    )
    disputes = spark.createDataFrame([(61, 1, "en cours"), (62, 2, "clôturé"), (63, 9, "ouvert")], "litige_id bigint, client_id bigint, statut_litige string")
    contracts = spark.createDataFrame(
        [(71, 1, "actif"), (72, 1, "résilié"), (73, 2, "suspendu"), (74, 9, None)],
        "contrat_id bigint, client_id bigint, statut_contrat string",
    )
    recovery = marts.customer_recovery(customers, invoices, payments, arrears, cases, RUN)
    return {
        "recovery": recovery, "cases": cases, "arrears": arrears,
        "reminders": marts.reminder_effectiveness(reminders, RUN),
        "disputes": marts.dispute_summary(disputes, RUN),
        "contracts": marts.contract_churn(contracts, RUN),
    }


def _by_id(df):
    return {r[0]: r.asDict() for r in df.collect()}


def test_customer_recovery(portfolio):
    rows = _by_id(portfolio["recovery"])
    assert set(rows) == {1, 2, 3}
    assert (rows[1]["montant_du"], rows[1]["montant_recouvre"], rows[1]["taux_recouvrement"]) == (
        Decimal("300.00"), Decimal("100.00"), Decimal("33.33"))
    assert rows[1]["niveau_risque_calcule"] == "CRITIQUE" and rows[1]["date_echeance"] == "2024-03-31"
    assert rows[2]["taux_recouvrement"] == Decimal("150.00") and rows[2]["niveau_risque_calcule"] == "SAIN"
    assert rows[3]["montant_du"] == 0 and rows[3]["nb_factures"] == 0 and rows[3]["date_echeance"] is None
    assert rows[3]["niveau_risque_calcule"] == "SAIN" and rows[3]["eventdate"] == "2025-01-31"


def test_reminders_disputes_contracts(portfolio):
    rem = _by_id(portfolio["reminders"])
    assert (rem[1]["nb_relances_total"], rem[1]["taux_efficacite_relance"], rem[1]["efficacite_categorie"]) == (2, 50.0, "EFFICACE")
    assert (rem[2]["nb_relances_total"], rem[2]["taux_efficacite_relance"], rem[2]["efficacite_categorie"]) == (1, 0.0, "FAIBLE")
    assert {k: v["a_litige_actif"] for k, v in _by_id(portfolio["disputes"]).items()} == {1: "OUI", 2: "NON", 9: "OUI"}
    assert {k: v["statut_global"] for k, v in _by_id(portfolio["contracts"]).items()} == {
        1: "CLIENT_ACTIF", 2: "CLIENT_SUSPENDU", 9: "CLIENT_CHURN"}


def test_aging_trusts_the_label(portfolio):
    rows = [r.asDict() for r in marts.arrears_aging(portfolio["arrears"], RUN).collect()]
    assert rows == [{"bucket_anciennete": "181-365 jours", "nb_impayes": 1, "montant_total": Decimal("200.00"),
                     "nb_clients_concernes": 1, "eventdate": "2025-01-31"}]


def test_agency_counts_a_customer_recovery_once_per_case(portfolio):
    rows = _by_id(marts.agency_performance(portfolio["cases"], portfolio["recovery"], RUN))
    assert set(rows) == {"Interne", "Agence Alpha"}
    interne = rows["Interne"]
    assert (interne["nb_dossiers"], interne["montant_dette_total"], interne["montant_recouvre_total"],
            interne["nb_clients"], interne["taux_recouvrement_agence"]) == (2, Decimal("200.00"), Decimal("200.00"), 1, Decimal("100.00"))
    alpha = rows["Agence Alpha"]
    assert (alpha["montant_recouvre_total"], alpha["taux_recouvrement_agence"]) == (Decimal("0.00"), Decimal("0.00"))


def test_global_kpis(portfolio):
    row = marts.global_kpis(portfolio["recovery"], portfolio["disputes"], portfolio["contracts"], RUN).collect()[0]
    assert (row["nb_clients_total"], row["montant_du_total"], row["montant_recouvre_total"]) == (3, Decimal("350.00"), Decimal("175.00"))
    assert (row["nb_clients_critique"], row["nb_clients_eleve"], row["nb_litiges_ouverts_total"], row["nb_clients_churn"]) == (1, 0, 1, 1)
    assert row["taux_recouvrement_global"] == Decimal("50.00")


def test_global_kpis_with_no_customers(spark, portfolio):
    empty = portfolio["recovery"].limit(0)
    row = marts.global_kpis(empty, portfolio["disputes"].limit(0), portfolio["contracts"].limit(0), RUN).collect()[0]
    assert row["nb_clients_total"] == 0 and row["montant_du_total"] is None and row["nb_clients_critique"] is None
    assert row["nb_litiges_ouverts_total"] == 0 and row["nb_clients_churn"] == 0
    assert row["taux_recouvrement_global"] == Decimal("0.00")


def test_risk_and_reminder_thresholds(spark):
    customers = spark.createDataFrame([(i, None, None, None, None, None) for i in range(1, 9)],
                                      "client_id bigint, nom string, prenom string, segment string, statut_client string, score_risque bigint")
    days = [30, 31, 90, 91, 180, 181, 360, 361]
    arrears = spark.createDataFrame([(i, str(i), "1", str(d), "x") for i, d in enumerate(days, 1)],
                                    "impaye_id bigint, client_id string, montant_impaye string, jours_retard string, bucket_anciennete string")
    none = spark.createDataFrame([], "facture_id bigint, client_id bigint, montant_total string, date_echeance string")
    pay = spark.createDataFrame([], "paiement_id bigint, client_id bigint, montant_paye string")
    cases = spark.createDataFrame([], "dossier_id bigint, client_id bigint, montant_total_dette string, agence_recouvrement string")
    tiers = {r["id_client"]: r["niveau_risque_calcule"]
             for r in marts.customer_recovery(customers, none, pay, arrears, cases, RUN).collect()}
    assert [tiers[i] for i in range(1, 9)] == ["SAIN", "FAIBLE", "FAIBLE", "MOYEN", "MOYEN", "ELEVE", "ELEVE", "CRITIQUE"]

    # 1999 paid of 10000 is 19.99; 2 of 10 is 20; 4999 of 10000 is 49.99; 1 of 2 is 50
    rows = []
    for cid, (paid, total) in enumerate([(1999, 10000), (2, 10), (4999, 10000), (1, 2)], 1):
        rows += [(cid * 100000 + k, cid, "paiement effectue" if k < paid else "refus") for k in range(total)]
    reminders = spark.createDataFrame(rows, "relance_id bigint, client_id bigint, resultat string")
    got = {r["id_client"]: (r["taux_efficacite_relance"], r["efficacite_categorie"])
           for r in marts.reminder_effectiveness(reminders, RUN).collect()}
    assert got == {1: (19.99, "FAIBLE"), 2: (20.0, "MOYENNE"), 3: (49.99, "MOYENNE"), 4: (50.0, "EFFICACE")}


def test_text_customer_ids_are_read_as_integers(spark, portfolio):
    # one dirty id turns the whole column into text, as JSON inference does
    invoices = spark.createDataFrame(
        [(11, "1", "100.00", "2024-01-31"), (12, "2", "50.00", "2024-02-15"), (13, "x12", "9.00", "2024-01-01")],
        "facture_id bigint, client_id string, montant_total string, date_echeance string",
    )
    customers = spark.createDataFrame([(1, "A", "a", "p", "actif", 1), (2, "B", "b", "p", "actif", 2)],
                                      "client_id bigint, nom string, prenom string, segment string, statut_client string, score_risque bigint")
    none = spark.createDataFrame([], "paiement_id bigint, client_id bigint, montant_paye string")
    arrears = spark.createDataFrame([], "impaye_id bigint, client_id string, montant_impaye string, jours_retard string, bucket_anciennete string")
    cases = spark.createDataFrame([], "dossier_id bigint, client_id string, montant_total_dette string, agence_recouvrement string")
    rows = _by_id(marts.customer_recovery(customers, invoices, none, arrears, cases, RUN))
    assert (rows[1]["montant_du"], rows[2]["montant_du"]) == (Decimal("100.00"), Decimal("50.00"))
    reminders = spark.createDataFrame([(1, " 7", "refus"), (2, "7", "refus")], "relance_id bigint, client_id string, resultat string")
    assert dict(marts.reminder_effectiveness(reminders, RUN).dtypes)["id_client"] == "bigint"


def test_dispute_reasons_and_instalments_by_hand(spark):
    from datetime import datetime
    from decimal import Decimal

    from dunning.operators import marts

    run = datetime(2025, 1, 31, 6)
    disputes = spark.createDataFrame(
        [(1, 5, "prix", "ouvert", "10"), (2, 5, "prix", "clôturé", "2.5"), (3, 6, None, "rejeté", "abc")],
        "litige_id bigint, client_id bigint, motif_litige string, statut_litige string, montant_conteste string")
    got = {r["motif_litige"]: tuple(r)[1:] for r in marts.dispute_reason_summary(disputes, run).collect()}
    assert got == {"prix": (2, 1, 0, 1, 1, Decimal("12.50"), Decimal("10.00"), "2025-01-31"),
                   None: (1, 0, 0, 0, 1, None, None, "2025-01-31")}
    plans = spark.createDataFrame(
        [(1, 5, 3, "10", "Mensuelle", "actif", "31/01/2024"), (2, 5, 2, "1", "hebdomadaire", "actif", "2024-02-01"),
         (3, 5, 2, "1", "parfois", "actif", "2024-02-01")],
        "echeancier_id bigint, client_id bigint, nb_echeances bigint, montant_echeance string, periodicite string, "
        "statut_echeancier string, date_premiere_echeance string")
    got = {r["mois"]: (r["nb_echeanciers"], r["nb_echeances"], r["montant_du"]) for r in marts.instalment_plan_summary(plans, run).collect()}
    assert got == {"2024-01": (1, 1, Decimal("10.00")), "2024-02": (2, 3, Decimal("12.00")),
                   "2024-03": (1, 1, Decimal("10.00")), None: (1, 0, None)}
