-- Silver form of the mouvements_financiers feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN type_mouvement = '' OR regexp_matches(type_mouvement, '[^\x{00}-\x{FF}]') THEN type_mouvement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(type_mouvement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), type_mouvement) END AS type_mouvement,
        CASE WHEN montant = '' OR regexp_matches(montant, '[^\x{00}-\x{FF}]') THEN montant ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant) END AS montant,
        CASE WHEN devise = '' OR regexp_matches(devise, '[^\x{00}-\x{FF}]') THEN devise ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(devise, ''), lambda ch: printf('%02X', unicode(ch))), '')))), devise) END AS devise,
        CASE WHEN date_mouvement = '' OR regexp_matches(date_mouvement, '[^\x{00}-\x{FF}]') THEN date_mouvement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_mouvement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_mouvement) END AS date_mouvement,
        CASE WHEN libelle = '' OR regexp_matches(libelle, '[^\x{00}-\x{FF}]') THEN libelle ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(libelle, ''), lambda ch: printf('%02X', unicode(ch))), '')))), libelle) END AS libelle
    )
    FROM mouvements_financiers
),
trimmed AS (
    SELECT * REPLACE (
        trim(type_mouvement, ' ') AS type_mouvement,
        trim(montant, ' ') AS montant,
        trim(devise, ' ') AS devise,
        trim(date_mouvement, ' ') AS date_mouvement,
        trim(libelle, ' ') AS libelle
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(type_mouvement, '[#@!]+$', ''), ' ') AS type_mouvement,
        trim(regexp_replace(montant, '[#@!]+$', ''), ' ') AS montant,
        trim(regexp_replace(devise, '[#@!]+$', ''), ' ') AS devise,
        trim(regexp_replace(date_mouvement, '[#@!]+$', ''), ' ') AS date_mouvement,
        trim(regexp_replace(libelle, '[#@!]+$', ''), ' ') AS libelle
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(type_mouvement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE type_mouvement END AS type_mouvement,
        CASE WHEN upper(montant) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant END AS montant,
        CASE WHEN upper(devise) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE devise END AS devise,
        CASE WHEN upper(date_mouvement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_mouvement END AS date_mouvement,
        CASE WHEN upper(libelle) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE libelle END AS libelle
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(type_mouvement, ' {2,}', ' ', 'g') AS type_mouvement,
        regexp_replace(montant, ' {2,}', ' ', 'g') AS montant,
        regexp_replace(devise, ' {2,}', ' ', 'g') AS devise,
        regexp_replace(date_mouvement, ' {2,}', ' ', 'g') AS date_mouvement,
        regexp_replace(libelle, ' {2,}', ' ', 'g') AS libelle
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(type_mouvement) AS type_mouvement
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_mouvement AS VARCHAR), CAST(devise AS VARCHAR), CAST(libelle AS VARCHAR), CAST(montant AS VARCHAR), CAST(mouvement_id AS VARCHAR), CAST(type_mouvement AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY mouvement_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT mouvement_id, client_id, type_mouvement, montant, devise, date_mouvement, libelle,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'mouvements_financiers' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
  AND coalesce(regexp_matches(montant, '^ *(\+?([0-9]+\.?[0-9]*|\.[0-9]+)|-(0+\.?0*|\.0+))([eE][+-]?[0-9]+)? *$'), false)
