-- Cleaned age-band and agency labels outside the marts' allow-lists, with row counts.
SELECT 'impayes' AS table_name, 'bucket_anciennete' AS column_name, bucket_anciennete AS valeur, count(*) AS n_rows
FROM silver_impayes
WHERE bucket_anciennete IS NULL
    OR bucket_anciennete NOT IN ('0-30 jours', '31-60 jours', '61-90 jours', '91-180 jours', '181-365 jours', '365+ jours')
GROUP BY bucket_anciennete
UNION ALL
SELECT 'dossiers_recouvrement', 'agence_recouvrement', agence_recouvrement, count(*)
FROM silver_dossiers_recouvrement
WHERE agence_recouvrement IS NULL
    OR agence_recouvrement NOT IN ('Interne', 'RecouvreTout', 'Agence Alpha', 'DebtCollect Pro')
GROUP BY agence_recouvrement
