-- Every raw row the cleaning job leaves out of silver, with the reason.
SELECT * FROM (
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
    FROM (SELECT *, client_id AS raw_key FROM debiteurs)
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
),
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(adresse AS VARCHAR), CAST(client_id AS VARCHAR), CAST(date_creation AS VARCHAR), CAST(email AS VARCHAR), CAST(genre AS VARCHAR), CAST(nom AS VARCHAR), CAST(prenom AS VARCHAR), CAST(score_risque AS VARCHAR), CAST(segment AS VARCHAR), CAST(statut_client AS VARCHAR), CAST(telephone AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, client_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'debiteurs' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN type_contrat = '' OR regexp_matches(type_contrat, '[^\x{00}-\x{FF}]') THEN type_contrat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(type_contrat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), type_contrat) END AS type_contrat,
        CASE WHEN offre = '' OR regexp_matches(offre, '[^\x{00}-\x{FF}]') THEN offre ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(offre, ''), lambda ch: printf('%02X', unicode(ch))), '')))), offre) END AS offre,
        CASE WHEN statut_contrat = '' OR regexp_matches(statut_contrat, '[^\x{00}-\x{FF}]') THEN statut_contrat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_contrat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_contrat) END AS statut_contrat,
        CASE WHEN date_debut = '' OR regexp_matches(date_debut, '[^\x{00}-\x{FF}]') THEN date_debut ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_debut, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_debut) END AS date_debut,
        CASE WHEN date_fin = '' OR regexp_matches(date_fin, '[^\x{00}-\x{FF}]') THEN date_fin ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_fin, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_fin) END AS date_fin,
        CASE WHEN montant_mensuel = '' OR regexp_matches(montant_mensuel, '[^\x{00}-\x{FF}]') THEN montant_mensuel ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_mensuel, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_mensuel) END AS montant_mensuel
    )
    FROM (SELECT *, contrat_id AS raw_key FROM contrats)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), CAST(date_debut AS VARCHAR), CAST(date_fin AS VARCHAR), CAST(montant_mensuel AS VARCHAR), CAST(offre AS VARCHAR), CAST(statut_contrat AS VARCHAR), CAST(type_contrat AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, contrat_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'contrats' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN numero_facture = '' OR regexp_matches(numero_facture, '[^\x{00}-\x{FF}]') THEN numero_facture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(numero_facture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), numero_facture) END AS numero_facture,
        CASE WHEN date_emission = '' OR regexp_matches(date_emission, '[^\x{00}-\x{FF}]') THEN date_emission ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_emission, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_emission) END AS date_emission,
        CASE WHEN date_echeance = '' OR regexp_matches(date_echeance, '[^\x{00}-\x{FF}]') THEN date_echeance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_echeance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_echeance) END AS date_echeance,
        CASE WHEN montant_total = '' OR regexp_matches(montant_total, '[^\x{00}-\x{FF}]') THEN montant_total ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_total, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_total) END AS montant_total,
        CASE WHEN devise = '' OR regexp_matches(devise, '[^\x{00}-\x{FF}]') THEN devise ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(devise, ''), lambda ch: printf('%02X', unicode(ch))), '')))), devise) END AS devise,
        CASE WHEN statut_facture = '' OR regexp_matches(statut_facture, '[^\x{00}-\x{FF}]') THEN statut_facture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_facture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_facture) END AS statut_facture
    )
    FROM (SELECT *, facture_id AS raw_key FROM factures)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), CAST(date_echeance AS VARCHAR), CAST(date_emission AS VARCHAR), CAST(devise AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(montant_total AS VARCHAR), CAST(numero_facture AS VARCHAR), CAST(statut_facture AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, facture_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'factures' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN montant_paye = '' OR regexp_matches(montant_paye, '[^\x{00}-\x{FF}]') THEN montant_paye ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_paye, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_paye) END AS montant_paye,
        CASE WHEN date_paiement = '' OR regexp_matches(date_paiement, '[^\x{00}-\x{FF}]') THEN date_paiement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_paiement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_paiement) END AS date_paiement,
        CASE WHEN mode_paiement = '' OR regexp_matches(mode_paiement, '[^\x{00}-\x{FF}]') THEN mode_paiement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(mode_paiement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), mode_paiement) END AS mode_paiement,
        CASE WHEN reference_transaction = '' OR regexp_matches(reference_transaction, '[^\x{00}-\x{FF}]') THEN reference_transaction ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(reference_transaction, ''), lambda ch: printf('%02X', unicode(ch))), '')))), reference_transaction) END AS reference_transaction
    )
    FROM (SELECT *, paiement_id AS raw_key FROM paiements)
),
trimmed AS (
    SELECT * REPLACE (
        trim(montant_paye, ' ') AS montant_paye,
        trim(date_paiement, ' ') AS date_paiement,
        trim(mode_paiement, ' ') AS mode_paiement,
        trim(reference_transaction, ' ') AS reference_transaction
    )
    FROM repaired
),
unjunked AS (
    SELECT * REPLACE (
        trim(regexp_replace(montant_paye, '[#@!]+$', ''), ' ') AS montant_paye,
        trim(regexp_replace(date_paiement, '[#@!]+$', ''), ' ') AS date_paiement,
        trim(regexp_replace(mode_paiement, '[#@!]+$', ''), ' ') AS mode_paiement,
        trim(regexp_replace(reference_transaction, '[#@!]+$', ''), ' ') AS reference_transaction
    )
    FROM trimmed
),
denulled AS (
    SELECT * REPLACE (
        CASE WHEN upper(montant_paye) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE montant_paye END AS montant_paye,
        CASE WHEN upper(date_paiement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE date_paiement END AS date_paiement,
        CASE WHEN upper(mode_paiement) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE mode_paiement END AS mode_paiement,
        CASE WHEN upper(reference_transaction) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE reference_transaction END AS reference_transaction
    )
    FROM unjunked
),
collapsed AS (
    SELECT * REPLACE (
        regexp_replace(montant_paye, ' {2,}', ' ', 'g') AS montant_paye,
        regexp_replace(date_paiement, ' {2,}', ' ', 'g') AS date_paiement,
        regexp_replace(mode_paiement, ' {2,}', ' ', 'g') AS mode_paiement,
        regexp_replace(reference_transaction, ' {2,}', ' ', 'g') AS reference_transaction
    )
    FROM denulled
),
cleaned AS (
    SELECT * REPLACE (
        lower(mode_paiement) AS mode_paiement
    )
    FROM collapsed
),
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_paiement AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(mode_paiement AS VARCHAR), CAST(montant_paye AS VARCHAR), CAST(paiement_id AS VARCHAR), CAST(reference_transaction AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, paiement_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'paiements' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN client_id = '' OR regexp_matches(client_id, '[^\x{00}-\x{FF}]') THEN client_id ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(client_id, ''), lambda ch: printf('%02X', unicode(ch))), '')))), client_id) END AS client_id,
        CASE WHEN montant_impaye = '' OR regexp_matches(montant_impaye, '[^\x{00}-\x{FF}]') THEN montant_impaye ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_impaye, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_impaye) END AS montant_impaye,
        CASE WHEN jours_retard = '' OR regexp_matches(jours_retard, '[^\x{00}-\x{FF}]') THEN jours_retard ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(jours_retard, ''), lambda ch: printf('%02X', unicode(ch))), '')))), jours_retard) END AS jours_retard,
        CASE WHEN bucket_anciennete = '' OR regexp_matches(bucket_anciennete, '[^\x{00}-\x{FF}]') THEN bucket_anciennete ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(bucket_anciennete, ''), lambda ch: printf('%02X', unicode(ch))), '')))), bucket_anciennete) END AS bucket_anciennete,
        CASE WHEN date_constat = '' OR regexp_matches(date_constat, '[^\x{00}-\x{FF}]') THEN date_constat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_constat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_constat) END AS date_constat
    )
    FROM (SELECT *, impaye_id AS raw_key FROM impayes)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(bucket_anciennete AS VARCHAR), CAST(client_id AS VARCHAR), CAST(date_constat AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(impaye_id AS VARCHAR), CAST(jours_retard AS VARCHAR), CAST(montant_impaye AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, impaye_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'impayes' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN date_relance = '' OR regexp_matches(date_relance, '[^\x{00}-\x{FF}]') THEN date_relance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_relance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_relance) END AS date_relance,
        CASE WHEN canal = '' OR regexp_matches(canal, '[^\x{00}-\x{FF}]') THEN canal ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(canal, ''), lambda ch: printf('%02X', unicode(ch))), '')))), canal) END AS canal,
        CASE WHEN type_relance = '' OR regexp_matches(type_relance, '[^\x{00}-\x{FF}]') THEN type_relance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(type_relance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), type_relance) END AS type_relance,
        CASE WHEN resultat = '' OR regexp_matches(resultat, '[^\x{00}-\x{FF}]') THEN resultat ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(resultat, ''), lambda ch: printf('%02X', unicode(ch))), '')))), resultat) END AS resultat,
        CASE WHEN commentaire = '' OR regexp_matches(commentaire, '[^\x{00}-\x{FF}]') THEN commentaire ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(commentaire, ''), lambda ch: printf('%02X', unicode(ch))), '')))), commentaire) END AS commentaire,
        CASE WHEN agent = '' OR regexp_matches(agent, '[^\x{00}-\x{FF}]') THEN agent ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(agent, ''), lambda ch: printf('%02X', unicode(ch))), '')))), agent) END AS agent
    )
    FROM (SELECT *, relance_id AS raw_key FROM relances)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(agent AS VARCHAR), CAST(canal AS VARCHAR), CAST(client_id AS VARCHAR), CAST(commentaire AS VARCHAR), CAST(date_relance AS VARCHAR), CAST(dossier_id AS VARCHAR), CAST(niveau AS VARCHAR), CAST(relance_id AS VARCHAR), CAST(resultat AS VARCHAR), CAST(type_relance AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, relance_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'relances' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN date_ouverture = '' OR regexp_matches(date_ouverture, '[^\x{00}-\x{FF}]') THEN date_ouverture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_ouverture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_ouverture) END AS date_ouverture,
        CASE WHEN montant_total_dette = '' OR regexp_matches(montant_total_dette, '[^\x{00}-\x{FF}]') THEN montant_total_dette ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_total_dette, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_total_dette) END AS montant_total_dette,
        CASE WHEN agence_recouvrement = '' OR regexp_matches(agence_recouvrement, '[^\x{00}-\x{FF}]') THEN agence_recouvrement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(agence_recouvrement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), agence_recouvrement) END AS agence_recouvrement,
        CASE WHEN statut_dossier = '' OR regexp_matches(statut_dossier, '[^\x{00}-\x{FF}]') THEN statut_dossier ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_dossier, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_dossier) END AS statut_dossier
    )
    FROM (SELECT *, dossier_id AS raw_key FROM dossiers_recouvrement)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(agence_recouvrement AS VARCHAR), CAST(client_id AS VARCHAR), CAST(date_ouverture AS VARCHAR), CAST(dossier_id AS VARCHAR), CAST(montant_total_dette AS VARCHAR), CAST(priorite AS VARCHAR), CAST(statut_dossier AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, dossier_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'dossiers_recouvrement' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN motif_litige = '' OR regexp_matches(motif_litige, '[^\x{00}-\x{FF}]') THEN motif_litige ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(motif_litige, ''), lambda ch: printf('%02X', unicode(ch))), '')))), motif_litige) END AS motif_litige,
        CASE WHEN statut_litige = '' OR regexp_matches(statut_litige, '[^\x{00}-\x{FF}]') THEN statut_litige ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_litige, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_litige) END AS statut_litige,
        CASE WHEN date_ouverture = '' OR regexp_matches(date_ouverture, '[^\x{00}-\x{FF}]') THEN date_ouverture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_ouverture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_ouverture) END AS date_ouverture,
        CASE WHEN date_cloture = '' OR regexp_matches(date_cloture, '[^\x{00}-\x{FF}]') THEN date_cloture ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_cloture, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_cloture) END AS date_cloture,
        CASE WHEN montant_conteste = '' OR regexp_matches(montant_conteste, '[^\x{00}-\x{FF}]') THEN montant_conteste ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_conteste, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_conteste) END AS montant_conteste
    )
    FROM (SELECT *, litige_id AS raw_key FROM litiges)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_cloture AS VARCHAR), CAST(date_ouverture AS VARCHAR), CAST(facture_id AS VARCHAR), CAST(litige_id AS VARCHAR), CAST(montant_conteste AS VARCHAR), CAST(motif_litige AS VARCHAR), CAST(statut_litige AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, litige_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'litiges' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN montant_echeance = '' OR regexp_matches(montant_echeance, '[^\x{00}-\x{FF}]') THEN montant_echeance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant_echeance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant_echeance) END AS montant_echeance,
        CASE WHEN periodicite = '' OR regexp_matches(periodicite, '[^\x{00}-\x{FF}]') THEN periodicite ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(periodicite, ''), lambda ch: printf('%02X', unicode(ch))), '')))), periodicite) END AS periodicite,
        CASE WHEN date_premiere_echeance = '' OR regexp_matches(date_premiere_echeance, '[^\x{00}-\x{FF}]') THEN date_premiere_echeance ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_premiere_echeance, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_premiere_echeance) END AS date_premiere_echeance,
        CASE WHEN statut_echeancier = '' OR regexp_matches(statut_echeancier, '[^\x{00}-\x{FF}]') THEN statut_echeancier ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(statut_echeancier, ''), lambda ch: printf('%02X', unicode(ch))), '')))), statut_echeancier) END AS statut_echeancier
    )
    FROM (SELECT *, echeancier_id AS raw_key FROM echeanciers)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_premiere_echeance AS VARCHAR), CAST(dossier_id AS VARCHAR), CAST(echeancier_id AS VARCHAR), CAST(montant_echeance AS VARCHAR), CAST(nb_echeances AS VARCHAR), CAST(periodicite AS VARCHAR), CAST(statut_echeancier AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, echeancier_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'echeanciers' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN type_mouvement = '' OR regexp_matches(type_mouvement, '[^\x{00}-\x{FF}]') THEN type_mouvement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(type_mouvement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), type_mouvement) END AS type_mouvement,
        CASE WHEN montant = '' OR regexp_matches(montant, '[^\x{00}-\x{FF}]') THEN montant ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(montant, ''), lambda ch: printf('%02X', unicode(ch))), '')))), montant) END AS montant,
        CASE WHEN devise = '' OR regexp_matches(devise, '[^\x{00}-\x{FF}]') THEN devise ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(devise, ''), lambda ch: printf('%02X', unicode(ch))), '')))), devise) END AS devise,
        CASE WHEN date_mouvement = '' OR regexp_matches(date_mouvement, '[^\x{00}-\x{FF}]') THEN date_mouvement ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_mouvement, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_mouvement) END AS date_mouvement,
        CASE WHEN libelle = '' OR regexp_matches(libelle, '[^\x{00}-\x{FF}]') THEN libelle ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(libelle, ''), lambda ch: printf('%02X', unicode(ch))), '')))), libelle) END AS libelle
    )
    FROM (SELECT *, mouvement_id AS raw_key FROM mouvements_financiers)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(date_mouvement AS VARCHAR), CAST(devise AS VARCHAR), CAST(libelle AS VARCHAR), CAST(montant AS VARCHAR), CAST(mouvement_id AS VARCHAR), CAST(type_mouvement AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, mouvement_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'mouvements_financiers' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' WHEN NOT coalesce(regexp_matches(montant, '^ *(\+?([0-9]+\.?[0-9]*|\.[0-9]+)|-(0+\.?0*|\.0+))([eE][+-]?[0-9]+)? *$'), false) THEN 'negative_amount' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
UNION ALL
SELECT * FROM (
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN numero_ligne = '' OR regexp_matches(numero_ligne, '[^\x{00}-\x{FF}]') THEN numero_ligne ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(numero_ligne, ''), lambda ch: printf('%02X', unicode(ch))), '')))), numero_ligne) END AS numero_ligne,
        CASE WHEN modele_terminal = '' OR regexp_matches(modele_terminal, '[^\x{00}-\x{FF}]') THEN modele_terminal ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(modele_terminal, ''), lambda ch: printf('%02X', unicode(ch))), '')))), modele_terminal) END AS modele_terminal,
        CASE WHEN motif_suspension = '' OR regexp_matches(motif_suspension, '[^\x{00}-\x{FF}]') THEN motif_suspension ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(motif_suspension, ''), lambda ch: printf('%02X', unicode(ch))), '')))), motif_suspension) END AS motif_suspension,
        CASE WHEN date_suspension = '' OR regexp_matches(date_suspension, '[^\x{00}-\x{FF}]') THEN date_suspension ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_suspension, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_suspension) END AS date_suspension,
        CASE WHEN date_reactivation = '' OR regexp_matches(date_reactivation, '[^\x{00}-\x{FF}]') THEN date_reactivation ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(date_reactivation, ''), lambda ch: printf('%02X', unicode(ch))), '')))), date_reactivation) END AS date_reactivation
    )
    FROM (SELECT *, suspension_id AS raw_key FROM suspensions_ligne)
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
flagged AS (
    SELECT *, client_id IS NULL OR CAST(client_id AS VARCHAR) IN ('9999999', '999999') AS test_client
    FROM cleaned
),
hashed AS (
    SELECT *, md5(concat_ws('||', CAST(client_id AS VARCHAR), CAST(contrat_id AS VARCHAR), CAST(date_reactivation AS VARCHAR), CAST(date_suspension AS VARCHAR), CAST(modele_terminal AS VARCHAR), CAST(motif_suspension AS VARCHAR), CAST(numero_ligne AS VARCHAR), CAST(suspension_id AS VARCHAR))) AS record_id
    FROM flagged
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_client, suspension_id ORDER BY eventdate DESC, depot_ts DESC, record_id
    ) AS version_rank
    FROM hashed
)
SELECT 'suspensions_ligne' AS table_name, CAST(raw_key AS VARCHAR) AS cle, eventdate, depot_ts,
    CASE WHEN test_client THEN 'test_or_null_client' WHEN version_rank > 1 THEN 'superseded' END AS raison
FROM ranked
)
WHERE raison IS NOT NULL
