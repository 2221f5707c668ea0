-- Payments credited to the customer's last reminder of the 30 days before them, per kind of reminder.
WITH sent AS (
    SELECT relance_id, client_id, TRY_CAST(date_relance AS TIMESTAMP) AS at FROM silver_relances
    WHERE regexp_full_match(date_relance, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
),
paid AS (
    SELECT paiement_id, client_id, TRY_CAST(date_paiement AS TIMESTAMP) AS at, TRY_CAST(montant_paye AS DECIMAL(18,2)) AS amount
    FROM silver_paiements
    WHERE regexp_full_match(date_paiement, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
        AND regexp_matches(montant_paye, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
),
matched AS (
    SELECT p.amount, coalesce(s.relance_id, -1) AS relance_id,
        row_number() OVER (PARTITION BY p.client_id, p.paiement_id ORDER BY s.at DESC, s.relance_id DESC NULLS LAST) AS n
    FROM paid p JOIN sent s ON s.client_id = p.client_id AND s.at <= p.at AND s.at >= p.at - INTERVAL 720 HOUR
    WHERE p.amount > 0
),
credited AS (SELECT relance_id, sum(amount) AS credit FROM matched WHERE n = 1 GROUP BY relance_id)
SELECT canal, type_relance, niveau, count(*) AS nb_relances, count(credit) AS nb_relances_payees,
    coalesce(sum(credit), 0) AS montant_credite,
    CAST(round(CAST(count(credit) * 100 AS DECIMAL(30,10)) / count(*), 2) AS DOUBLE) AS taux_paiement
FROM silver_relances r LEFT JOIN credited c ON coalesce(r.relance_id, -1) = c.relance_id
GROUP BY canal, type_relance, niveau
