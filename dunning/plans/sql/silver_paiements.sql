-- Silver form of the paiements feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN montant_paye = '' OR regexp_matches(montant_paye, '[^\x{00}-\x{FF}]') THEN montant_paye ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_paye, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_paye) END AS montant_paye,
        CASE WHEN date_paiement = '' OR regexp_matches(date_paiement, '[^\x{00}-\x{FF}]') THEN date_paiement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_paiement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_paiement) END AS date_paiement,
        CASE WHEN mode_paiement = '' OR regexp_matches(mode_paiement, '[^\x{00}-\x{FF}]') THEN mode_paiement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(mode_paiement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), mode_paiement) END AS mode_paiement,
        CASE WHEN reference_transaction = '' OR regexp_matches(reference_transaction, '[^\x{00}-\x{FF}]') THEN reference_transaction ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(reference_transaction, ''), lambda ch: printf('%02X', unicode(ch))), '')))), reference_transaction) END AS reference_transaction
    )
    FROM paiements
),
trimmed AS (
    SELECT * REPLACE (
        trim(montant_paye, ' ') AS montant_paye,
        trim(date_paiement, ' ') AS date_paiement,
        trim(mode_paiement, ' ') AS mode_paiement,
        trim(reference_transaction, ' ') AS reference_transaction
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(montant_paye, '[#@!]+$', ''), ' ') AS montant_paye,
        trim(regexp_replace(date_paiement, '[#@!]+$', ''), ' ') AS date_paiement,
        trim(regexp_replace(mode_paiement, '[#@!]+$', ''), ' ') AS mode_paiement,
        trim(regexp_replace(reference_transaction, '[#@!]+$', ''), ' ') AS reference_transaction
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(montant_paye) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_paye END AS montant_paye,
        CASE WHEN upper(date_paiement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_paiement END AS date_paiement,
        CASE WHEN upper(mode_paiement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE mode_paiement END AS mode_paiement,
        CASE WHEN upper(reference_transaction) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE reference_transaction END AS reference_transaction
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(montant_paye, ' {2,}', ' ', 'g') AS montant_paye,
        regexp_replace(date_paiement, ' {2,}', ' ', 'g') AS date_paiement,
        regexp_replace(mode_paiement, ' {2,}', ' ', 'g') AS mode_paiement,
        regexp_replace(reference_transaction, ' {2,}', ' ', 'g') AS reference_transaction
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(mode_paiement) AS mode_paiement
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_paiement AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(mode_paiement AS VARCHAR), CAST(montant_paye AS VARCHAR), CAST(paiement_id AS VARCHAR), CAST(reference_transaction AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY paiement_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT paiement_id, client_id, facture_id, montant_paye, date_paiement, mode_paiement, reference_transaction,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'paiements' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
