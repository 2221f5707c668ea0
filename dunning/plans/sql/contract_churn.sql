-- Per-customer contract mart: counts per exact status and the overall status.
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
