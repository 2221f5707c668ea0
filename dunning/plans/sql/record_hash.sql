-- Every raw invoice row with the MD5 of its payload in alphabetical column order.
SELECT facture_id, eventdate, depot_ts,
    md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), date_echeance, date_emission,
        devise, CAST(facture_id AS VARCHAR), montant_total, numero_facture, statut_facture)) AS record_id
FROM factures
