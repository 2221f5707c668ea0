-- Per customer: total invoiced, invoice count and greatest due-date text.
SELECT client_id,
    CAST(sum(CASE WHEN regexp_matches(montant_total, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
        THEN TRY_CAST(montant_total AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS montant_facture,
    count(facture_id) AS nb_factures,
    max(date_echeance) AS derniere_echeance
FROM silver_factures
GROUP BY client_id
