-- Silver form of the echeanciers feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN montant_echeance = '' OR regexp_matches(montant_echeance, '[^\x{00}-\x{FF}]') THEN montant_echeance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_echeance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_echeance) END AS montant_echeance,
        CASE WHEN periodicite = '' OR regexp_matches(periodicite, '[^\x{00}-\x{FF}]') THEN periodicite ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(periodicite, ''), lambda ch: printf('%02X', unicode(ch))), '')))), periodicite) END AS periodicite,
        CASE WHEN date_premiere_echeance = '' OR regexp_matches(date_premiere_echeance, '[^\x{00}-\x{FF}]') THEN date_premiere_echeance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_premiere_echeance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_premiere_echeance) END AS date_premiere_echeance,
        CASE WHEN statut_echeancier = '' OR regexp_matches(statut_echeancier, '[^\x{00}-\x{FF}]') THEN statut_echeancier ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_echeancier, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_echeancier) END AS statut_echeancier
    )
    FROM echeanciers
),
trimmed AS (
    SELECT * REPLACE (
        trim(montant_echeance, ' ') AS montant_echeance,
        trim(periodicite, ' ') AS periodicite,
        trim(date_premiere_echeance, ' ') AS date_premiere_echeance,
        trim(statut_echeancier, ' ') AS statut_echeancier
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(montant_echeance, '[#@!]+$', ''), ' ') AS montant_echeance,
        trim(regexp_replace(periodicite, '[#@!]+$', ''), ' ') AS periodicite,
        trim(regexp_replace(date_premiere_echeance, '[#@!]+$', ''), ' ') AS date_premiere_echeance,
        trim(regexp_replace(statut_echeancier, '[#@!]+$', ''), ' ') AS statut_echeancier
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(montant_echeance) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_echeance END AS montant_echeance,
        CASE WHEN upper(periodicite) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE periodicite END AS periodicite,
        CASE WHEN upper(date_premiere_echeance) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_premiere_echeance END AS date_premiere_echeance,
        CASE WHEN upper(statut_echeancier) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE statut_echeancier END AS statut_echeancier
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(montant_echeance, ' {2,}', ' ', 'g') AS montant_echeance,
        regexp_replace(periodicite, ' {2,}', ' ', 'g') AS periodicite,
        regexp_replace(date_premiere_echeance, ' {2,}', ' ', 'g') AS date_premiere_echeance,
        regexp_replace(statut_echeancier, ' {2,}', ' ', 'g') AS statut_echeancier
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(statut_echeancier) AS statut_echeancier
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_premiere_echeance AS VARCHAR), CAST(dossier_id AS VARCHAR), CAST(echeancier_id AS VARCHAR), CAST(montant_echeance AS VARCHAR), CAST(nb_echeances AS VARCHAR), CAST(periodicite AS VARCHAR), CAST(statut_echeancier AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY echeancier_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT echeancier_id, client_id, dossier_id, nb_echeances, montant_echeance, periodicite, date_premiere_echeance, statut_echeancier,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'echeanciers' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
