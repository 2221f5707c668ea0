-- Silver form of the relances feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN date_relance = '' OR regexp_matches(date_relance, '[^\x{00}-\x{FF}]') THEN date_relance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_relance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_relance) END AS date_relance,
        CASE WHEN canal = '' OR regexp_matches(canal, '[^\x{00}-\x{FF}]') THEN canal ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(canal, ''), lambda ch: printf('%02X', unicode(ch))), '')))), canal) END AS canal,
        CASE WHEN type_relance = '' OR regexp_matches(type_relance, '[^\x{00}-\x{FF}]') THEN type_relance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(type_relance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), type_relance) END AS type_relance,
        CASE WHEN resultat = '' OR regexp_matches(resultat, '[^\x{00}-\x{FF}]') THEN resultat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(resultat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), resultat) END AS resultat,
        CASE WHEN commentaire = '' OR regexp_matches(commentaire, '[^\x{00}-\x{FF}]') THEN commentaire ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(commentaire, ''), lambda ch: printf('%02X', unicode(ch))), '')))), commentaire) END AS commentaire,
        CASE WHEN agent = '' OR regexp_matches(agent, '[^\x{00}-\x{FF}]') THEN agent ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(agent, ''), lambda ch: printf('%02X', unicode(ch))), '')))), agent) END AS agent
    )
    FROM relances
),
trimmed AS (
    SELECT * REPLACE (
        trim(date_relance, ' ') AS date_relance,
        trim(canal, ' ') AS canal,
        trim(type_relance, ' ') AS type_relance,
        trim(resultat, ' ') AS resultat,
        trim(commentaire, ' ') AS commentaire,
        trim(agent, ' ') AS agent
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(date_relance, '[#@!]+$', ''), ' ') AS date_relance,
        trim(regexp_replace(canal, '[#@!]+$', ''), ' ') AS canal,
        trim(regexp_replace(type_relance, '[#@!]+$', ''), ' ') AS type_relance,
        trim(regexp_replace(resultat, '[#@!]+$', ''), ' ') AS resultat,
        trim(regexp_replace(commentaire, '[#@!]+$', ''), ' ') AS commentaire,
        trim(regexp_replace(agent, '[#@!]+$', ''), ' ') AS agent
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(date_relance) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_relance END AS date_relance,
        CASE WHEN upper(canal) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE canal END AS canal,
        CASE WHEN upper(type_relance) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE type_relance END AS type_relance,
        CASE WHEN upper(resultat) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE resultat END AS resultat,
        CASE WHEN upper(commentaire) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE commentaire END AS commentaire,
        CASE WHEN upper(agent) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE agent END AS agent
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(date_relance, ' {2,}', ' ', 'g') AS date_relance,
        regexp_replace(canal, ' {2,}', ' ', 'g') AS canal,
        regexp_replace(type_relance, ' {2,}', ' ', 'g') AS type_relance,
        regexp_replace(resultat, ' {2,}', ' ', 'g') AS resultat,
        regexp_replace(commentaire, ' {2,}', ' ', 'g') AS commentaire,
        regexp_replace(agent, ' {2,}', ' ', 'g') AS agent
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(type_relance) AS type_relance
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(agent AS VARCHAR), CAST(canal AS VARCHAR), CAST(client_id AS VARCHAR), CAST(commentaire AS VARCHAR), CAST(date_relance AS VARCHAR), CAST(dossier_id AS VARCHAR), CAST(niveau AS VARCHAR), CAST(relance_id AS VARCHAR), CAST(resultat AS VARCHAR), CAST(type_relance AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY relance_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT relance_id, client_id, dossier_id, date_relance, canal, type_relance, niveau, resultat, commentaire, agent,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'relances' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
