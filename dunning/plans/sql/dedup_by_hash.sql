-- Line suspensions de-duplicated by the hash of their cleaned payload.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN numero_ligne = '' OR regexp_matches(numero_ligne, '[^\x{00}-\x{FF}]') THEN numero_ligne ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(numero_ligne, ''), lambda ch: printf('%02X', unicode(ch))), '')))), numero_ligne) END AS numero_ligne,
        CASE WHEN modele_terminal = '' OR regexp_matches(modele_terminal, '[^\x{00}-\x{FF}]') THEN modele_terminal ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(modele_terminal, ''), lambda ch: printf('%02X', unicode(ch))), '')))), modele_terminal) END AS modele_terminal,
        CASE WHEN motif_suspension = '' OR regexp_matches(motif_suspension, '[^\x{00}-\x{FF}]') THEN motif_suspension ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(motif_suspension, ''), lambda ch: printf('%02X', unicode(ch))), '')))), motif_suspension) END AS motif_suspension,
        CASE WHEN date_suspension = '' OR regexp_matches(date_suspension, '[^\x{00}-\x{FF}]') THEN date_suspension ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_suspension, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_suspension) END AS date_suspension,
        CASE WHEN date_reactivation = '' OR regexp_matches(date_reactivation, '[^\x{00}-\x{FF}]') THEN date_reactivation ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_reactivation, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_reactivation) END AS date_reactivation
    )
    FROM suspensions_ligne
),
trimmed AS (
    SELECT * REPLACE (
        trim(numero_ligne, ' ') AS numero_ligne,
        trim(modele_terminal, ' ') AS modele_terminal,
        trim(motif_suspension, ' ') AS motif_suspension,
        trim(date_suspension, ' ') AS date_suspension,
        trim(date_reactivation, ' ') AS date_reactivation
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(numero_ligne, '[#@!]+$', ''), ' ') AS numero_ligne,
        trim(regexp_replace(modele_terminal, '[#@!]+$', ''), ' ') AS modele_terminal,
        trim(regexp_replace(motif_suspension, '[#@!]+$', ''), ' ') AS motif_suspension,
        trim(regexp_replace(date_suspension, '[#@!]+$', ''), ' ') AS date_suspension,
        trim(regexp_replace(date_reactivation, '[#@!]+$', ''), ' ') AS date_reactivation
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(numero_ligne) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE numero_ligne END AS numero_ligne,
        CASE WHEN upper(modele_terminal) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE modele_terminal END AS modele_terminal,
        CASE WHEN upper(motif_suspension) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE motif_suspension END AS motif_suspension,
        CASE WHEN upper(date_suspension) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_suspension END AS date_suspension,
        CASE WHEN upper(date_reactivation) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_reactivation END AS date_reactivation
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(numero_ligne, ' {2,}', ' ', 'g') AS numero_ligne,
        regexp_replace(modele_terminal, ' {2,}', ' ', 'g') AS modele_terminal,
        regexp_replace(motif_suspension, ' {2,}', ' ', 'g') AS motif_suspension,
        regexp_replace(date_suspension, ' {2,}', ' ', 'g') AS date_suspension,
        regexp_replace(date_reactivation, ' {2,}', ' ', 'g') AS date_reactivation
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(modele_terminal) AS modele_terminal
    )
    FROM collapsed
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), CAST(date_reactivation AS VARCHAR), CAST(date_suspension AS VARCHAR), CAST(modele_terminal AS VARCHAR), CAST(motif_suspension AS VARCHAR), CAST(numero_ligne AS VARCHAR), CAST(suspension_id AS VARCHAR))) AS record_id
    FROM cleaned
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_id ORDER BY eventdate DESC, depot_ts DESC
    ) AS version_rank
    FROM hashed
)
SELECT suspension_id, client_id, contrat_id, numero_ligne, modele_terminal, motif_suspension, date_suspension, date_reactivation, record_id
FROM ranked
WHERE version_rank = 1
