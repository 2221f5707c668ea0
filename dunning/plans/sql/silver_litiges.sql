-- Silver form of the litiges feed: cleaned strings, test customers dropped,
-- newest version per key, lineage stamped with the packaged reporting timestamp.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN motif_litige = '' OR regexp_matches(motif_litige, '[^\x{00}-\x{FF}]') THEN motif_litige ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(motif_litige, ''), lambda ch: printf('%02X', unicode(ch))), '')))), motif_litige) END AS motif_litige,
        CASE WHEN statut_litige = '' OR regexp_matches(statut_litige, '[^\x{00}-\x{FF}]') THEN statut_litige ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_litige, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_litige) END AS statut_litige,
        CASE WHEN date_ouverture = '' OR regexp_matches(date_ouverture, '[^\x{00}-\x{FF}]') THEN date_ouverture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_ouverture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_ouverture) END AS date_ouverture,
        CASE WHEN date_cloture = '' OR regexp_matches(date_cloture, '[^\x{00}-\x{FF}]') THEN date_cloture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_cloture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_cloture) END AS date_cloture,
        CASE WHEN montant_conteste = '' OR regexp_matches(montant_conteste, '[^\x{00}-\x{FF}]') THEN montant_conteste ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_conteste, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_conteste) END AS montant_conteste
    )
    FROM litiges
),
trimmed AS (
    SELECT * REPLACE (
        trim(motif_litige, ' ') AS motif_litige,
        trim(statut_litige, ' ') AS statut_litige,
        trim(date_ouverture, ' ') AS date_ouverture,
        trim(date_cloture, ' ') AS date_cloture,
        trim(montant_conteste, ' ') AS montant_conteste
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(motif_litige, '[#@!]+$', ''), ' ') AS motif_litige,
        trim(regexp_replace(statut_litige, '[#@!]+$', ''), ' ') AS statut_litige,
        trim(regexp_replace(date_ouverture, '[#@!]+$', ''), ' ') AS date_ouverture,
        trim(regexp_replace(date_cloture, '[#@!]+$', ''), ' ') AS date_cloture,
        trim(regexp_replace(montant_conteste, '[#@!]+$', ''), ' ') AS montant_conteste
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(motif_litige) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE motif_litige END AS motif_litige,
        CASE WHEN upper(statut_litige) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE statut_litige END AS statut_litige,
        CASE WHEN upper(date_ouverture) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_ouverture END AS date_ouverture,
        CASE WHEN upper(date_cloture) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_cloture END AS date_cloture,
        CASE WHEN upper(montant_conteste) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_conteste END AS montant_conteste
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(motif_litige, ' {2,}', ' ', 'g') AS motif_litige,
        regexp_replace(statut_litige, ' {2,}', ' ', 'g') AS statut_litige,
        regexp_replace(date_ouverture, ' {2,}', ' ', 'g') AS date_ouverture,
        regexp_replace(date_cloture, ' {2,}', ' ', 'g') AS date_cloture,
        regexp_replace(montant_conteste, ' {2,}', ' ', 'g') AS montant_conteste
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(statut_litige) AS statut_litige
    )
    FROM collapsed
),
kept AS (
    SELECT * FROM cleaned
    WHERE client_id IS NOT NULL AND CAST(client_id AS VARCHAR) NOT IN ('9999999', '999999')
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_cloture AS VARCHAR), CAST(date_ouverture AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(litige_id AS VARCHAR), CAST(montant_conteste AS VARCHAR), CAST(motif_litige AS VARCHAR), CAST(statut_litige AS VARCHAR))) AS record_id
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY litige_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT litige_id, client_id, facture_id, motif_litige, statut_litige, date_ouverture, date_cloture, montant_conteste,
    TIMESTAMP '2025-01-31 06:00:00' AS ingested_at, 'api_externe' AS source, 'litiges' AS table_name,
    '2025-01-31' AS eventdate, record_id
FROM ranked
WHERE version_rank = 1
