-- Per customer: total debt in collection and number of cases.
SELECT client_id,
    CAST(sum(CASE WHEN regexp_matches(montant_total_dette, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
        THEN TRY_CAST(montant_total_dette AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS montant_dette_total,
    count(dossier_id) AS nb_dossiers
FROM silver_dossiers_recouvrement
GROUP BY client_id
