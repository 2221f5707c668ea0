-- Newest landed version of each invoice key, values untouched.
WITH hashed AS (
    SELECT *,
        md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), date_echeance, date_emission,
            devise, CAST(facture_id AS VARCHAR), montant_total, numero_facture, statut_facture)) AS record_id
    FROM factures
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY facture_id ORDER BY eventdate DESC, depot_ts DESC, record_id)
        AS version_rank
    FROM hashed
)
SELECT facture_id, client_id, contrat_id, numero_facture, date_emission, date_echeance, montant_total, devise,
    statut_facture, eventdate, depot_ts
FROM ranked
WHERE version_rank = 1
