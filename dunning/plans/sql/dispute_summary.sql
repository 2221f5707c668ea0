-- Per-customer dispute mart: counts per exact status and an active flag.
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
