"""The monthly KPI history against the KPI mart, built anew over what had landed by each month end."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dunning.operators import marts
from dunning.operators.kpi_history import DATED_BY, kpi_monthly_history
from dunning.operators.silver import to_silver
from dunning.plans import queries
from tests.conftest import data_dir

KPIS = ["nb_clients_total", "montant_du_total", "montant_recouvre_total", "nb_clients_critique", "nb_clients_eleve",
        "nb_litiges_ouverts_total", "nb_clients_churn", "taux_recouvrement_global"]


def _rebuilt(feeds, last_day):
    """The KPI row over all rows landed by ``last_day``."""
    run_ts = datetime(2025, 1, 1)
    s = {t: to_silver(df.where(F.col("eventdate") <= F.lit(last_day)), t, run_ts) for t, df in feeds.items()}
    recovery = marts.customer_recovery(*[s[t] for t in ("debiteurs", "factures", "paiements", "impayes", "dossiers_recouvrement")], run_ts)
    kpis = marts.global_kpis(recovery, marts.dispute_summary(s["litiges"], run_ts), marts.contract_churn(s["contrats"], run_ts), run_ts)
    return tuple(kpis.select(*KPIS).first())


@pytest.mark.parametrize("folder, days", [("sf0.01", ["2024-06-30", "2024-12-31"]), ("odd", ["2024-03-31"])])
def test_months_equal_the_mart_rebuilt_then(spark, folder, days):
    feeds = {t: queries.read_feed(spark, data_dir(folder), t) for t in DATED_BY}
    history = {r["eventdate"]: tuple(r)[1:] for r in kpi_monthly_history(feeds).collect()}
    assert sorted(history) == [str(date(2024 + m // 12, m % 12 + 1, 1) - date.resolution) for m in range(1, 13)]
    for day in days:
        assert history[day] == _rebuilt(feeds, day), day


def test_months_before_the_first_customer_and_without_landings(spark):
    def feed(table, columns, rows):
        return spark.createDataFrame(rows, f"{columns}, eventdate date, depot_ts timestamp_ntz")

    at = {m: (date(2024, m, 5), datetime(2024, m, 5, 8)) for m in (1, 2, 3, 5)}
    feeds = {
        "debiteurs": feed("debiteurs", "client_id bigint, nom string, prenom string, segment string, statut_client string, score_risque bigint",
                          [(1, "a", "b", "c", "d", 1, *at[3])]),
        "factures": feed("factures", "facture_id bigint, client_id bigint, montant_total string, date_echeance string",
                         [(1, 1, "100", None, *at[1]), (1, 2, "100", None, *at[5]), (2, 1, "8", None, *at[5])]),
        "paiements": feed("paiements", "paiement_id bigint, client_id bigint, montant_paye string", [(1, 1, "25", *at[2])]),
        "impayes": feed("impayes", "impaye_id bigint, client_id string, montant_impaye string, jours_retard string, bucket_anciennete string",
                        [(1, " 1#", "5", "400", "x", *at[1]), (1, "1", "5", "200", "x", *at[5])]),
        "litiges": feed("litiges", "litige_id bigint, client_id bigint, statut_litige string", [(1, 3, "Ouvert", *at[2]), (1, 3, "clôturé", *at[5])]),
        "contrats": feed("contrats", "contrat_id bigint, client_id bigint, statut_contrat string", [(1, 3, "actif", *at[1]), (1, 3, "résilié", *at[3])]),
        "dossiers_recouvrement": feed("dossiers_recouvrement", "dossier_id bigint, client_id bigint, montant_total_dette string, agence_recouvrement string", []),
    }
    got = {r["eventdate"]: tuple(r)[1:] for r in kpi_monthly_history(feeds).collect()}
    assert got.keys() == {"2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31"}
    assert got["2024-02-29"][:7] == (0, None, None, None, None, 1, 0)
    assert got["2024-03-31"] == got["2024-04-30"]
    for day, row in got.items():
        assert row == _rebuilt(feeds, day), day
