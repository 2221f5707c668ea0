-- Silver form of the dossiers_recouvrement feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN date_ouverture = '' OR regexp_matches(date_ouverture, '[^\x{00}-\x{FF}]') THEN date_ouverture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_ouverture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_ouverture) END AS date_ouverture,
        CASE WHEN montant_total_dette = '' OR regexp_matches(montant_total_dette, '[^\x{00}-\x{FF}]') THEN montant_total_dette ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_total_dette, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_total_dette) END AS montant_total_dette,
        CASE WHEN agence_recouvrement = '' OR regexp_matches(agence_recouvrement, '[^\x{00}-\x{FF}]') THEN agence_recouvrement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(agence_recouvrement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), agence_recouvrement) END AS agence_recouvrement,
        CASE WHEN statut_dossier = '' OR regexp_matches(statut_dossier, '[^\x{00}-\x{FF}]') THEN statut_dossier ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_dossier, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_dossier) END AS statut_dossier
    )
    FROM dossiers_recouvrement
),
trimmed AS (
    SELECT * REPLACE (
        trim(date_ouverture, ' ') AS date_ouverture,
        trim(montant_total_dette, ' ') AS montant_total_dette,
        trim(agence_recouvrement, ' ') AS agence_recouvrement,
        trim(statut_dossier, ' ') AS statut_dossier
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(date_ouverture, '[#@!]+$', ''), ' ') AS date_ouverture,
        trim(regexp_replace(montant_total_dette, '[#@!]+$', ''), ' ') AS montant_total_dette,
        trim(regexp_replace(agence_recouvrement, '[#@!]+$', ''), ' ') AS agence_recouvrement,
        trim(regexp_replace(statut_dossier, '[#@!]+$', ''), ' ') AS statut_dossier
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(date_ouverture) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_ouverture END AS date_ouverture,
        CASE WHEN upper(montant_total_dette) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_total_dette END AS montant_total_dette,
        CASE WHEN upper(agence_recouvrement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE agence_recouvrement END AS agence_recouvrement,
        CASE WHEN upper(statut_dossier) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE statut_dossier END AS statut_dossier
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(date_ouverture, ' {2,}', ' ', 'g') AS date_ouverture,
        regexp_replace(montant_total_dette, ' {2,}', ' ', 'g') AS montant_total_dette,
        regexp_replace(agence_recouvrement, ' {2,}', ' ', 'g') AS agence_recouvrement,
        regexp_replace(statut_dossier, ' {2,}', ' ', 'g') AS statut_dossier
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(statut_dossier) AS statut_dossier
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(agence_recouvrement AS VARCHAR), CAST(client_id AS VARCHAR), CAST(date_ouverture AS VARCHAR), CAST(dossier_id AS VARCHAR), CAST(montant_total_dette AS VARCHAR), CAST(priorite AS VARCHAR), CAST(statut_dossier AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY dossier_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT dossier_id, client_id, date_ouverture, montant_total_dette, agence_recouvrement, statut_dossier, priorite,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'dossiers_recouvrement' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
