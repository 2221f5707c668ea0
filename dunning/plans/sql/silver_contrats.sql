-- Silver form of the contrats feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN type_contrat = '' OR regexp_matches(type_contrat, '[^\x{00}-\x{FF}]') THEN type_contrat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(type_contrat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), type_contrat) END AS type_contrat,
        CASE WHEN offre = '' OR regexp_matches(offre, '[^\x{00}-\x{FF}]') THEN offre ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(offre, ''), lambda ch: printf('%02X', unicode(ch))), '')))), offre) END AS offre,
        CASE WHEN statut_contrat = '' OR regexp_matches(statut_contrat, '[^\x{00}-\x{FF}]') THEN statut_contrat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_contrat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_contrat) END AS statut_contrat,
        CASE WHEN date_debut = '' OR regexp_matches(date_debut, '[^\x{00}-\x{FF}]') THEN date_debut ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_debut, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_debut) END AS date_debut,
        CASE WHEN date_fin = '' OR regexp_matches(date_fin, '[^\x{00}-\x{FF}]') THEN date_fin ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_fin, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_fin) END AS date_fin,
        CASE WHEN montant_mensuel = '' OR regexp_matches(montant_mensuel, '[^\x{00}-\x{FF}]') THEN montant_mensuel ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_mensuel, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_mensuel) END AS montant_mensuel
    )
    FROM contrats
),
trimmed AS (
    SELECT * REPLACE (
        trim(type_contrat, ' ') AS type_contrat,
        trim(offre, ' ') AS offre,
        trim(statut_contrat, ' ') AS statut_contrat,
        trim(date_debut, ' ') AS date_debut,
        trim(date_fin, ' ') AS date_fin,
        trim(montant_mensuel, ' ') AS montant_mensuel
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(type_contrat, '[#@!]+$', ''), ' ') AS type_contrat,
        trim(regexp_replace(offre, '[#@!]+$', ''), ' ') AS offre,
        trim(regexp_replace(statut_contrat, '[#@!]+$', ''), ' ') AS statut_contrat,
        trim(regexp_replace(date_debut, '[#@!]+$', ''), ' ') AS date_debut,
        trim(regexp_replace(date_fin, '[#@!]+$', ''), ' ') AS date_fin,
        trim(regexp_replace(montant_mensuel, '[#@!]+$', ''), ' ') AS montant_mensuel
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(type_contrat) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE type_contrat END AS type_contrat,
        CASE WHEN upper(offre) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE offre END AS offre,
        CASE WHEN upper(statut_contrat) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE statut_contrat END AS statut_contrat,
        CASE WHEN upper(date_debut) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_debut END AS date_debut,
        CASE WHEN upper(date_fin) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_fin END AS date_fin,
        CASE WHEN upper(montant_mensuel) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_mensuel END AS montant_mensuel
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(type_contrat, ' {2,}', ' ', 'g') AS type_contrat,
        regexp_replace(offre, ' {2,}', ' ', 'g') AS offre,
        regexp_replace(statut_contrat, ' {2,}', ' ', 'g') AS statut_contrat,
        regexp_replace(date_debut, ' {2,}', ' ', 'g') AS date_debut,
        regexp_replace(date_fin, ' {2,}', ' ', 'g') AS date_fin,
        regexp_replace(montant_mensuel, ' {2,}', ' ', 'g') AS montant_mensuel
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(type_contrat) AS type_contrat,
        lower(statut_contrat) AS statut_contrat
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), CAST(date_debut AS VARCHAR), CAST(date_fin AS VARCHAR), CAST(montant_mensuel AS VARCHAR), CAST(offre AS VARCHAR), CAST(statut_contrat AS VARCHAR), CAST(type_contrat AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY contrat_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT contrat_id, client_id, type_contrat, offre, statut_contrat, date_debut, date_fin, montant_mensuel,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'contrats' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
