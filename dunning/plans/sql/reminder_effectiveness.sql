-- Per-customer reminder mart: counts per exact outcome and the payment share.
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
