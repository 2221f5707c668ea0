-- One wide row per customer of the recovery mart with its other mart figures.
SELECT r.id_client, r.niveau_risque_calcule, r.montant_du, r.montant_recouvre, r.taux_recouvrement,
    m.nb_relances_total, m.efficacite_categorie, d.nb_litiges_total, d.a_litige_actif,
    c.nb_contrats_total, c.statut_global
FROM (
    WITH invoices AS (
        SELECT client_id,
            CAST(sum(CASE WHEN regexp_matches(montant_total, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                THEN TRY_CAST(montant_total AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS montant_facture,
            count(facture_id) AS nb_factures,
            max(date_echeance) AS derniere_echeance
        FROM silver_factures
        GROUP BY client_id
    ),
    payments AS (
        SELECT client_id,
            CAST(sum(CASE WHEN regexp_matches(montant_paye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                THEN TRY_CAST(montant_paye AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS montant_paye_total
        FROM silver_paiements
        GROUP BY client_id
    ),
    arrears AS (
        SELECT CASE WHEN regexp_matches(client_id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(client_id AS BIGINT) END AS client_key,
            sum(montant_impaye_num) AS montant_impaye_total,
            max(jours_retard_num) AS jours_retard_max
        FROM (
            SELECT impaye_id, client_id, bucket_anciennete,
                CASE WHEN regexp_matches(montant_impaye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                    THEN TRY_CAST(montant_impaye AS DECIMAL(18,2)) END AS montant_impaye_num,
                CASE WHEN regexp_matches(jours_retard, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$')
                    THEN TRY_CAST(trunc(TRY_CAST(jours_retard AS DECIMAL(38,18))) AS INTEGER) END AS jours_retard_num
            FROM silver_impayes
        )
        GROUP BY 1
    ),
    cases AS (
        SELECT client_id,
            CAST(sum(CASE WHEN regexp_matches(montant_total_dette, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                THEN TRY_CAST(montant_total_dette AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS montant_dette_total,
            count(dossier_id) AS nb_dossiers
        FROM silver_dossiers_recouvrement
        GROUP BY client_id
    ),
    joined AS (
        SELECT c.client_id AS id_client, c.nom AS nom_client, c.prenom, c.segment AS categorie_client,
            c.statut_client AS statut_recouvrement, c.score_risque,
            CAST(coalesce(i.montant_facture, 0) AS DECIMAL(28,2)) AS montant_du,
            coalesce(i.nb_factures, 0) AS nb_factures,
            i.derniere_echeance AS date_echeance,
            CAST(coalesce(p.montant_paye_total, 0) AS DECIMAL(28,2)) AS montant_recouvre,
            CAST(coalesce(a.montant_impaye_total, 0) AS DECIMAL(28,2)) AS montant_impaye_total,
            CAST(coalesce(a.jours_retard_max, 0) AS INTEGER) AS jours_retard_max,
            CAST(coalesce(d.montant_dette_total, 0) AS DECIMAL(28,2)) AS montant_dette_total,
            coalesce(d.nb_dossiers, 0) AS nb_dossiers
        FROM silver_debiteurs c
        LEFT JOIN invoices i ON i.client_id = c.client_id
        LEFT JOIN payments p ON p.client_id = c.client_id
        LEFT JOIN arrears a ON a.client_key = c.client_id
        LEFT JOIN cases d ON d.client_id = c.client_id
    )
    SELECT id_client, nom_client, prenom, categorie_client, statut_recouvrement, score_risque,
        montant_du, nb_factures, date_echeance, montant_recouvre, montant_impaye_total, jours_retard_max,
        montant_dette_total, nb_dossiers,
        -- percentage in integer cents: half up to 6 decimals, then to 2
        CASE WHEN montant_du > 0 THEN CAST(CAST(sign(montant_recouvre) * (((2 * abs(CAST(montant_recouvre * 100 AS HUGEINT)) * 100000000
                + CAST(montant_du * 100 AS HUGEINT)) // (2 * CAST(montant_du * 100 AS HUGEINT)) + 5000) // 10000) AS DECIMAL(35,0)) * 0.01 AS DECIMAL(35,2))
            ELSE CAST(0 AS DECIMAL(35,2)) END AS taux_recouvrement,
        CASE WHEN jours_retard_max > 360 THEN 'CRITIQUE' WHEN jours_retard_max > 180 THEN 'ELEVE'
            WHEN jours_retard_max > 90 THEN 'MOYEN' WHEN jours_retard_max > 30 THEN 'FAIBLE' ELSE 'SAIN' END
            AS niveau_risque_calcule,
        '2025-01-31' AS eventdate
    FROM joined
) r
LEFT JOIN (
    WITH counts AS (
        SELECT client_id AS id_client,
            count(relance_id) AS nb_relances_total,
            count(*) FILTER (WHERE resultat = 'paiement effectue') AS nb_paiements_suite_relance,
            count(*) FILTER (WHERE resultat = 'promesse de paiement') AS nb_promesses,
            count(*) FILTER (WHERE resultat = 'sans suite') AS nb_sans_suite,
            count(*) FILTER (WHERE resultat = 'refus') AS nb_refus
        FROM silver_relances
        GROUP BY client_id
    ),
    rated AS (
        SELECT *,
            -- exact quotient, half up to 2 decimals, in integer arithmetic
            CASE WHEN nb_relances_total > 0
                THEN CAST((2 * nb_paiements_suite_relance * 10000 + nb_relances_total) // (2 * nb_relances_total) AS DOUBLE) / 100
                ELSE 0.0 END AS taux_efficacite_relance
        FROM counts
    )
    SELECT id_client, nb_relances_total, nb_paiements_suite_relance, nb_promesses, nb_sans_suite, nb_refus,
        taux_efficacite_relance, '2025-01-31' AS eventdate,
        CASE WHEN taux_efficacite_relance >= 50 THEN 'EFFICACE' WHEN taux_efficacite_relance >= 20 THEN 'MOYENNE'
            ELSE 'FAIBLE' END AS efficacite_categorie
    FROM rated
) m ON m.id_client = r.id_client
LEFT JOIN (
    SELECT client_id AS id_client,
        count(litige_id) AS nb_litiges_total,
        count(*) FILTER (WHERE statut_litige = 'ouvert') AS nb_litiges_ouverts,
        count(*) FILTER (WHERE statut_litige = 'en cours') AS nb_litiges_en_cours,
        count(*) FILTER (WHERE statut_litige = 'clôturé') AS nb_litiges_clotures,
        '2025-01-31' AS eventdate,
        CASE WHEN count(*) FILTER (WHERE statut_litige IN ('ouvert', 'en cours')) > 0 THEN 'OUI' ELSE 'NON' END
            AS a_litige_actif
    FROM silver_litiges
    GROUP BY client_id
) d ON d.id_client = r.id_client
LEFT JOIN (
    SELECT client_id AS id_client,
        count(contrat_id) AS nb_contrats_total,
        count(*) FILTER (WHERE statut_contrat = 'actif') AS nb_contrats_actifs,
        count(*) FILTER (WHERE statut_contrat = 'résilié') AS nb_contrats_resilies,
        count(*) FILTER (WHERE statut_contrat = 'suspendu') AS nb_contrats_suspendus,
        CASE WHEN count(*) FILTER (WHERE statut_contrat = 'actif') > 0 THEN 'CLIENT_ACTIF'
            WHEN count(*) FILTER (WHERE statut_contrat = 'suspendu') > 0 THEN 'CLIENT_SUSPENDU'
            ELSE 'CLIENT_CHURN' END AS statut_global,
        '2025-01-31' AS eventdate
    FROM silver_contrats
    GROUP BY client_id
) c ON c.id_client = r.id_client
