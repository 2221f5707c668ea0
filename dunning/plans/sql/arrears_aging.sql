-- Arrears by valid age band: count, amount unpaid and distinct customer id texts.
SELECT bucket_anciennete,
    count(impaye_id) AS nb_impayes,
    CAST(sum(montant_impaye_num) AS DECIMAL(28,2)) AS montant_total,
    count(DISTINCT client_id) AS nb_clients_concernes,
    '2025-01-31' AS eventdate
FROM (
    SELECT impaye_id, client_id, bucket_anciennete,
        CASE WHEN regexp_matches(montant_impaye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(montant_impaye AS DECIMAL(18,2)) END AS montant_impaye_num,
        CASE WHEN regexp_matches(jours_retard, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$')
            THEN TRY_CAST(trunc(TRY_CAST(jours_retard AS DECIMAL(38,18))) AS INTEGER) END AS jours_retard_num
    FROM silver_impayes
)
WHERE bucket_anciennete IN ('0-30 jours', '31-60 jours', '61-90 jours', '91-180 jours', '181-365 jours', '365+ jours')
GROUP BY bucket_anciennete
