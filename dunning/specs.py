"""Table registry and the business constants shared by every job.

The raw feeds arrive from the collection platform's paged API.  Each feed has
one business key; every other column is payload.  Landing metadata
(``eventdate``, the landing day, and ``depot_ts``, the time the landing file was
written) orders the versions of a key but is never part of the payload.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed: its name and its business key column."""

    name: str
    key: str


# The eleven feeds of the collection platform and their business keys.
FEEDS: tuple[FeedSpec, ...] = (
    FeedSpec("debiteurs", "client_id"),
    FeedSpec("contrats", "contrat_id"),
    FeedSpec("factures", "facture_id"),
    FeedSpec("paiements", "paiement_id"),
    FeedSpec("impayes", "impaye_id"),
    FeedSpec("relances", "relance_id"),
    FeedSpec("dossiers_recouvrement", "dossier_id"),
    FeedSpec("litiges", "litige_id"),
    FeedSpec("echeanciers", "echeancier_id"),
    FeedSpec("mouvements_financiers", "mouvement_id"),
    FeedSpec("suspensions_ligne", "suspension_id"),
)
FEED_BY_NAME: dict[str, FeedSpec] = {f.name: f for f in FEEDS}
FEED_NAMES: tuple[str, ...] = tuple(f.name for f in FEEDS)

# The columns that each feed is declared to have, with their types.
FEED_COLUMNS: dict[str, str] = {
    "debiteurs": (
        "client_id bigint, nom string, prenom string, email string, telephone string, segment string, statut_client string, "
        "score_risque bigint, genre string, date_creation string, adresse struct<rue: string, code_postal: string, ville: string>"
    ),
    "contrats": (
        "contrat_id bigint, client_id bigint, type_contrat string, offre string, statut_contrat string, date_debut string, "
        "date_fin string, montant_mensuel string"
    ),
    "factures": (
        "facture_id bigint, client_id bigint, contrat_id bigint, numero_facture string, date_emission string, "
        "date_echeance string, montant_total string, devise string, statut_facture string"
    ),
    "paiements": (
        "paiement_id bigint, client_id bigint, facture_id bigint, montant_paye string, date_paiement string, "
        "mode_paiement string, reference_transaction string"
    ),
    "impayes": (
        "impaye_id bigint, client_id string, facture_id bigint, montant_impaye string, jours_retard string, "
        "bucket_anciennete string, date_constat string"
    ),
    "relances": (
        "relance_id bigint, client_id bigint, dossier_id bigint, date_relance string, canal string, type_relance string, "
        "niveau bigint, resultat string, commentaire string, agent string"
    ),
    "dossiers_recouvrement": (
        "dossier_id bigint, client_id bigint, date_ouverture string, montant_total_dette string, agence_recouvrement string, "
        "statut_dossier string, priorite bigint"
    ),
    "litiges": (
        "litige_id bigint, client_id bigint, facture_id bigint, motif_litige string, statut_litige string, "
        "date_ouverture string, date_cloture string, montant_conteste string"
    ),
    "echeanciers": (
        "echeancier_id bigint, client_id bigint, dossier_id bigint, nb_echeances bigint, montant_echeance string, "
        "periodicite string, date_premiere_echeance string, statut_echeancier string"
    ),
    "mouvements_financiers": (
        "mouvement_id bigint, client_id bigint, type_mouvement string, montant string, devise string, date_mouvement string, "
        "libelle string"
    ),
    "suspensions_ligne": (
        "suspension_id bigint, client_id bigint, contrat_id bigint, numero_ligne string, modele_terminal string, "
        "motif_suspension string, date_suspension string, date_reactivation string"
    ),
}

CUSTOMER_TABLE = "debiteurs"
CUSTOMER_KEY = "client_id"

# Landing metadata carried by every raw feed row.
LANDING_DAY = "eventdate"
LANDING_TS = "depot_ts"
LANDING_COLUMNS = (LANDING_DAY, LANDING_TS)

# Columns added to every silver table, in output order.
LINEAGE_COLUMNS = ("ingested_at", "source", "table_name", "eventdate")
RECORD_ID = "record_id"
SOURCE_LABEL = "api_externe"

# Customer ids used by the platform for test accounts.
TEST_CLIENT_IDS = ("9999999", "999999")

# Values that stand for "no value", compared after upper-casing.
PLACEHOLDER_TOKENS = ("", "NULL", "N/A", "NA", "NONE", "-", "UNDEFINED")

# Characters forming junk suffixes appended by the source system.
JUNK_SUFFIX_CHARS = "#@!"

# A string column is lower-cased when its lower-cased name contains one of these.
CATEGORICAL_NAME_FRAGMENTS = (
    "statut", "email", "categorie", "segment", "type", "genre", "etat", "mode",
)

# The feed whose winning row must carry a non-negative amount, and that column.
AMOUNT_RULE_TABLE = "mouvements_financiers"
AMOUNT_RULE_COLUMN = "montant"

# Age bands and agencies accepted by the dashboard marts (exact, case-sensitive).
VALID_AGE_BANDS = (
    "0-30 jours", "31-60 jours", "61-90 jours", "91-180 jours", "181-365 jours", "365+ jours",
)
VALID_AGENCIES = ("Interne", "RecouvreTout", "Agence Alpha", "DebtCollect Pro")

# Reminder outcomes, dispute statuses and contract statuses counted by the marts.
REMINDER_PAID = "paiement effectue"
REMINDER_PROMISE = "promesse de paiement"
REMINDER_NO_FOLLOW_UP = "sans suite"
REMINDER_REFUSED = "refus"
DISPUTE_OPEN = "ouvert"
DISPUTE_ONGOING = "en cours"
DISPUTE_CLOSED = "clôturé"
CONTRACT_ACTIVE = "actif"
CONTRACT_TERMINATED = "résilié"
CONTRACT_SUSPENDED = "suspendu"

# Gold mart folder names.
GOLD_RECOVERY = "gold_recouvrement"
GOLD_REMINDERS = "gold_relances"
GOLD_DISPUTES = "gold_litiges"
GOLD_CONTRACTS = "gold_contrats"
GOLD_AGING = "gold_aging"
GOLD_AGENCIES = "gold_agence_performance"
GOLD_KPIS = "gold_kpis_globaux"
