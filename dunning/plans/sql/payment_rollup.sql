-- Per customer: total amount paid.
SELECT client_id,
    CAST(sum(CASE WHEN regexp_matches(montant_paye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
        THEN TRY_CAST(montant_paye AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS montant_paye_total
FROM silver_paiements
GROUP BY client_id
