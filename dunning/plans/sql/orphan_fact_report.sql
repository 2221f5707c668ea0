-- Per fact feed: cleaned rows whose customer is missing from the cleaned customers.
WITH known AS (SELECT DISTINCT client_id FROM silver_debiteurs)
SELECT 'contrats' AS table_name, count(*) AS n_rows,
    count(*) FILTER (WHERE k.client_id IS NULL) AS n_orphan_rows,
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END) AS n_orphan_clients
FROM silver_contrats f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'factures', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_factures f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'paiements', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_paiements f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'impayes', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_impayes f LEFT JOIN known k
    ON k.client_id = CASE WHEN regexp_matches(f.client_id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(f.client_id AS BIGINT) END
UNION ALL
SELECT 'relances', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_relances f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'dossiers_recouvrement', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_dossiers_recouvrement f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'litiges', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_litiges f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'echeanciers', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_echeanciers f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'mouvements_financiers', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_mouvements_financiers f LEFT JOIN known k ON k.client_id = f.client_id
UNION ALL
SELECT 'suspensions_ligne', count(*), count(*) FILTER (WHERE k.client_id IS NULL),
    count(DISTINCT CASE WHEN k.client_id IS NULL THEN f.client_id END)
FROM silver_suspensions_ligne f LEFT JOIN known k ON k.client_id = f.client_id
