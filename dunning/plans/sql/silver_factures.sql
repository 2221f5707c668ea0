-- Silver form of the factures feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN numero_facture = '' OR regexp_matches(numero_facture, '[^\x{00}-\x{FF}]') THEN numero_facture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(numero_facture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), numero_facture) END AS numero_facture,
        CASE WHEN date_emission = '' OR regexp_matches(date_emission, '[^\x{00}-\x{FF}]') THEN date_emission ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_emission, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_emission) END AS date_emission,
        CASE WHEN date_echeance = '' OR regexp_matches(date_echeance, '[^\x{00}-\x{FF}]') THEN date_echeance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_echeance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_echeance) END AS date_echeance,
        CASE WHEN montant_total = '' OR regexp_matches(montant_total, '[^\x{00}-\x{FF}]') THEN montant_total ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_total, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_total) END AS montant_total,
        CASE WHEN devise = '' OR regexp_matches(devise, '[^\x{00}-\x{FF}]') THEN devise ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(devise, ''), lambda ch: printf('%02X', unicode(ch))), '')))), devise) END AS devise,
        CASE WHEN statut_facture = '' OR regexp_matches(statut_facture, '[^\x{00}-\x{FF}]') THEN statut_facture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_facture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_facture) END AS statut_facture
    )
    FROM factures
),
trimmed AS (
    SELECT * REPLACE (
        trim(numero_facture, ' ') AS numero_facture,
        trim(date_emission, ' ') AS date_emission,
        trim(date_echeance, ' ') AS date_echeance,
        trim(montant_total, ' ') AS montant_total,
        trim(devise, ' ') AS devise,
        trim(statut_facture, ' ') AS statut_facture
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(numero_facture, '[#@!]+$', ''), ' ') AS numero_facture,
        trim(regexp_replace(date_emission, '[#@!]+$', ''), ' ') AS date_emission,
        trim(regexp_replace(date_echeance, '[#@!]+$', ''), ' ') AS date_echeance,
        trim(regexp_replace(montant_total, '[#@!]+$', ''), ' ') AS montant_total,
        trim(regexp_replace(devise, '[#@!]+$', ''), ' ') AS devise,
        trim(regexp_replace(statut_facture, '[#@!]+$', ''), ' ') AS statut_facture
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(numero_facture) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE numero_facture END AS numero_facture,
        CASE WHEN upper(date_emission) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_emission END AS date_emission,
        CASE WHEN upper(date_echeance) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_echeance END AS date_echeance,
        CASE WHEN upper(montant_total) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_total END AS montant_total,
        CASE WHEN upper(devise) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE devise END AS devise,
        CASE WHEN upper(statut_facture) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE statut_facture END AS statut_facture
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(numero_facture, ' {2,}', ' ', 'g') AS numero_facture,
        regexp_replace(date_emission, ' {2,}', ' ', 'g') AS date_emission,
        regexp_replace(date_echeance, ' {2,}', ' ', 'g') AS date_echeance,
        regexp_replace(montant_total, ' {2,}', ' ', 'g') AS montant_total,
        regexp_replace(devise, ' {2,}', ' ', 'g') AS devise,
        regexp_replace(statut_facture, ' {2,}', ' ', 'g') AS statut_facture
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(statut_facture) AS statut_facture
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), CAST(date_echeance AS VARCHAR), CAST(date_emission AS VARCHAR), CAST(devise AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(montant_total AS VARCHAR), CAST(numero_facture AS VARCHAR), CAST(statut_facture AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY facture_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT facture_id, client_id, contrat_id, numero_facture, date_emission, date_echeance, montant_total, devise, statut_facture,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'factures' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
