-- Silver form of the impayes feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN client_id = '' OR regexp_matches(client_id, '[^\x{00}-\x{FF}]') THEN client_id ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(client_id, ''), lambda ch: printf('%02X', unicode(ch))), '')))), client_id) END AS client_id,
        CASE WHEN montant_impaye = '' OR regexp_matches(montant_impaye, '[^\x{00}-\x{FF}]') THEN montant_impaye ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_impaye, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_impaye) END AS montant_impaye,
        CASE WHEN jours_retard = '' OR regexp_matches(jours_retard, '[^\x{00}-\x{FF}]') THEN jours_retard ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(jours_retard, ''), lambda ch: printf('%02X', unicode(ch))), '')))), jours_retard) END AS jours_retard,
        CASE WHEN bucket_anciennete = '' OR regexp_matches(bucket_anciennete, '[^\x{00}-\x{FF}]') THEN bucket_anciennete ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(bucket_anciennete, ''), lambda ch: printf('%02X', unicode(ch))), '')))), bucket_anciennete) END AS bucket_anciennete,
        CASE WHEN date_constat = '' OR regexp_matches(date_constat, '[^\x{00}-\x{FF}]') THEN date_constat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_constat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_constat) END AS date_constat
    )
    FROM impayes
),
trimmed AS (
    SELECT * REPLACE (
        trim(client_id, ' ') AS client_id,
        trim(montant_impaye, ' ') AS montant_impaye,
        trim(jours_retard, ' ') AS jours_retard,
        trim(bucket_anciennete, ' ') AS bucket_anciennete,
        trim(date_constat, ' ') AS date_constat
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(client_id, '[#@!]+$', ''), ' ') AS client_id,
        trim(regexp_replace(montant_impaye, '[#@!]+$', ''), ' ') AS montant_impaye,
        trim(regexp_replace(jours_retard, '[#@!]+$', ''), ' ') AS jours_retard,
        trim(regexp_replace(bucket_anciennete, '[#@!]+$', ''), ' ') AS bucket_anciennete,
        trim(regexp_replace(date_constat, '[#@!]+$', ''), ' ') AS date_constat
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(client_id) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE client_id END AS client_id,
        CASE WHEN upper(montant_impaye) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_impaye END AS montant_impaye,
        CASE WHEN upper(jours_retard) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE jours_retard END AS jours_retard,
        CASE WHEN upper(bucket_anciennete) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE bucket_anciennete END AS bucket_anciennete,
        CASE WHEN upper(date_constat) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_constat END AS date_constat
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(client_id, ' {2,}', ' ', 'g') AS client_id,
        regexp_replace(montant_impaye, ' {2,}', ' ', 'g') AS montant_impaye,
        regexp_replace(jours_retard, ' {2,}', ' ', 'g') AS jours_retard,
        regexp_replace(bucket_anciennete, ' {2,}', ' ', 'g') AS bucket_anciennete,
        regexp_replace(date_constat, ' {2,}', ' ', 'g') AS date_constat
    )
    FROM denulled
),
cleaned AS (
    SELECT * FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(bucket_anciennete AS VARCHAR), CAST(client_id AS VARCHAR), CAST(date_constat AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(impaye_id AS VARCHAR), CAST(jours_retard AS VARCHAR), CAST(montant_impaye AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY impaye_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT impaye_id, client_id, facture_id, montant_impaye, jours_retard, bucket_anciennete, date_constat,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'impayes' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
