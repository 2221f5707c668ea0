-- Per invoice: invoiced, paid, still due, in arrears, and arrears less what is due.
WITH paid AS (
    SELECT facture_id, count(*) AS nb,
        sum(CASE WHEN regexp_matches(montant_paye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(montant_paye AS DECIMAL(18,2)) END) AS paye
    FROM silver_paiements GROUP BY facture_id
),
unpaid AS (
    SELECT facture_id,
        sum(CASE WHEN regexp_matches(montant_impaye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(montant_impaye AS DECIMAL(18,2)) END) AS montant_impaye
    FROM silver_impayes GROUP BY facture_id
),
billed AS (
    SELECT facture_id, client_id,
        CASE WHEN regexp_matches(montant_total, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(montant_total AS DECIMAL(18,2)) END AS montant_facture
    FROM silver_factures
)
SELECT facture_id, client_id, montant_facture, coalesce(nb, 0) AS nb_paiements, coalesce(paye, 0) AS montant_paye,
    montant_facture - coalesce(paye, 0) AS reste_a_payer, montant_impaye,
    montant_impaye - (montant_facture - coalesce(paye, 0)) AS ecart
FROM billed LEFT JOIN paid USING (facture_id) LEFT JOIN unpaid USING (facture_id)
