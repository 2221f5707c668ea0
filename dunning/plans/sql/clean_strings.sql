-- Every customer row with its string columns cleaned in the fixed six-step order.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN nom = '' OR regexp_matches(nom, '[^\x{00}-\x{FF}]') THEN nom ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(nom, ''), lambda ch: printf('%02X', unicode(ch))), '')))), nom) END AS nom,
        CASE WHEN prenom = '' OR regexp_matches(prenom, '[^\x{00}-\x{FF}]') THEN prenom ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(prenom, ''), lambda ch: printf('%02X', unicode(ch))), '')))), prenom) END AS prenom,
        CASE WHEN email = '' OR regexp_matches(email, '[^\x{00}-\x{FF}]') THEN email ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(email, ''), lambda ch: printf('%02X', unicode(ch))), '')))), email) END AS email,
        CASE WHEN telephone = '' OR regexp_matches(telephone, '[^\x{00}-\x{FF}]') THEN telephone ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(telephone, ''), lambda ch: printf('%02X', unicode(ch))), '')))), telephone) END AS telephone,
        CASE WHEN segment = '' OR regexp_matches(segment, '[^\x{00}-\x{FF}]') THEN segment ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(segment, ''), lambda ch: printf('%02X', unicode(ch))), '')))), segment) END AS segment,
        CASE WHEN statut_client = '' OR regexp_matches(statut_client, '[^\x{00}-\x{FF}]') THEN statut_client ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_client, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_client) END AS statut_client,
        CASE WHEN genre = '' OR regexp_matches(genre, '[^\x{00}-\x{FF}]') THEN genre ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(genre, ''), lambda ch: printf('%02X', unicode(ch))), '')))), genre) END AS genre,
        CASE WHEN date_creation = '' OR regexp_matches(date_creation, '[^\x{00}-\x{FF}]') THEN date_creation ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_creation, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_creation) END AS date_creation
    )
    FROM debiteurs
),
trimmed AS (
    SELECT * REPLACE (
        trim(nom, ' ') AS nom,
        trim(prenom, ' ') AS prenom,
        trim(email, ' ') AS email,
        trim(telephone, ' ') AS telephone,
        trim(segment, ' ') AS segment,
        trim(statut_client, ' ') AS statut_client,
        trim(genre, ' ') AS genre,
        trim(date_creation, ' ') AS date_creation
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(nom, '[#@!]+$', ''), ' ') AS nom,
        trim(regexp_replace(prenom, '[#@!]+$', ''), ' ') AS prenom,
        trim(regexp_replace(email, '[#@!]+$', ''), ' ') AS email,
        trim(regexp_replace(telephone, '[#@!]+$', ''), ' ') AS telephone,
        trim(regexp_replace(segment, '[#@!]+$', ''), ' ') AS segment,
        trim(regexp_replace(statut_client, '[#@!]+$', ''), ' ') AS statut_client,
        trim(regexp_replace(genre, '[#@!]+$', ''), ' ') AS genre,
        trim(regexp_replace(date_creation, '[#@!]+$', ''), ' ') AS date_creation
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(nom) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE nom END AS nom,
        CASE WHEN upper(prenom) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE prenom END AS prenom,
        CASE WHEN upper(email) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE email END AS email,
        CASE WHEN upper(telephone) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE telephone END AS telephone,
        CASE WHEN upper(segment) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE segment END AS segment,
        CASE WHEN upper(statut_client) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE statut_client END AS statut_client,
        CASE WHEN upper(genre) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE genre END AS genre,
        CASE WHEN upper(date_creation) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_creation END AS date_creation
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(nom, ' {2,}', ' ', 'g') AS nom,
        regexp_replace(prenom, ' {2,}', ' ', 'g') AS prenom,
        regexp_replace(email, ' {2,}', ' ', 'g') AS email,
        regexp_replace(telephone, ' {2,}', ' ', 'g') AS telephone,
        regexp_replace(segment, ' {2,}', ' ', 'g') AS segment,
        regexp_replace(statut_client, ' {2,}', ' ', 'g') AS statut_client,
        regexp_replace(genre, ' {2,}', ' ', 'g') AS genre,
        regexp_replace(date_creation, ' {2,}', ' ', 'g') AS date_creation
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(email) AS email,
        lower(segment) AS segment,
        lower(statut_client) AS statut_client,
        lower(genre) AS genre
    )
    FROM collapsed
)
SELECT client_id, nom, prenom, email, telephone, segment, statut_client, score_risque, genre, date_creation, adresse, eventdate, depot_ts
FROM cleaned
