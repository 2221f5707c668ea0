-- Per feed, keys seen in more than one raw row, with distinct payload versions.
    SELECT 'debiteurs' AS table_name, CAST(client_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(client_id, nom, prenom, email, telephone, segment, statut_client, score_risque, genre, date_creation, adresse)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM debiteurs
    GROUP BY client_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'contrats' AS table_name, CAST(contrat_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(contrat_id, client_id, type_contrat, offre, statut_contrat, date_debut, date_fin, montant_mensuel)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM contrats
    GROUP BY contrat_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'factures' AS table_name, CAST(facture_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(facture_id, client_id, contrat_id, numero_facture, date_emission, date_echeance, montant_total, devise, statut_facture)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM factures
    GROUP BY facture_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'paiements' AS table_name, CAST(paiement_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(paiement_id, client_id, facture_id, montant_paye, date_paiement, mode_paiement, reference_transaction)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM paiements
    GROUP BY paiement_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'impayes' AS table_name, CAST(impaye_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(impaye_id, client_id, facture_id, montant_impaye, jours_retard, bucket_anciennete, date_constat)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM impayes
    GROUP BY impaye_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'relances' AS table_name, CAST(relance_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(relance_id, client_id, dossier_id, date_relance, canal, type_relance, niveau, resultat, commentaire, agent)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM relances
    GROUP BY relance_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'dossiers_recouvrement' AS table_name, CAST(dossier_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(dossier_id, client_id, date_ouverture, montant_total_dette, agence_recouvrement, statut_dossier, priorite)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM dossiers_recouvrement
    GROUP BY dossier_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'litiges' AS table_name, CAST(litige_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(litige_id, client_id, facture_id, motif_litige, statut_litige, date_ouverture, date_cloture, montant_conteste)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM litiges
    GROUP BY litige_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'echeanciers' AS table_name, CAST(echeancier_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(echeancier_id, client_id, dossier_id, nb_echeances, montant_echeance, periodicite, date_premiere_echeance, statut_echeancier)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM echeanciers
    GROUP BY echeancier_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'mouvements_financiers' AS table_name, CAST(mouvement_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(mouvement_id, client_id, type_mouvement, montant, devise, date_mouvement, libelle)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM mouvements_financiers
    GROUP BY mouvement_id
    HAVING count(*) > 1
UNION ALL
    SELECT 'suspensions_ligne' AS table_name, CAST(suspension_id AS VARCHAR) AS cle, count(*) AS n_rows,
        count(DISTINCT struct_pack(suspension_id, client_id, contrat_id, numero_ligne, modele_terminal, motif_suspension, date_suspension, date_reactivation)) AS n_versions,
        min(eventdate) AS first_eventdate, max(eventdate) AS last_eventdate
    FROM suspensions_ligne
    GROUP BY suspension_id
    HAVING count(*) > 1
