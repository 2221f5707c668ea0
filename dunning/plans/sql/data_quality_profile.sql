-- Per feed and string column: values changed by each cleaning step.
    SELECT 'debiteurs' AS table_name, 'nom' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT nom AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'prenom' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT prenom AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'email' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT email AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'telephone' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT telephone AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'segment' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT segment AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'statut_client' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT statut_client AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'genre' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT genre AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'debiteurs' AS table_name, 'date_creation' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_creation AS v0 FROM debiteurs))))))
UNION ALL
    SELECT 'contrats' AS table_name, 'type_contrat' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT type_contrat AS v0 FROM contrats))))))
UNION ALL
    SELECT 'contrats' AS table_name, 'offre' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT offre AS v0 FROM contrats))))))
UNION ALL
    SELECT 'contrats' AS table_name, 'statut_contrat' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT statut_contrat AS v0 FROM contrats))))))
UNION ALL
    SELECT 'contrats' AS table_name, 'date_debut' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_debut AS v0 FROM contrats))))))
UNION ALL
    SELECT 'contrats' AS table_name, 'date_fin' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_fin AS v0 FROM contrats))))))
UNION ALL
    SELECT 'contrats' AS table_name, 'montant_mensuel' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_mensuel AS v0 FROM contrats))))))
UNION ALL
    SELECT 'factures' AS table_name, 'numero_facture' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT numero_facture AS v0 FROM factures))))))
UNION ALL
    SELECT 'factures' AS table_name, 'date_emission' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_emission AS v0 FROM factures))))))
UNION ALL
    SELECT 'factures' AS table_name, 'date_echeance' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_echeance AS v0 FROM factures))))))
UNION ALL
    SELECT 'factures' AS table_name, 'montant_total' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_total AS v0 FROM factures))))))
UNION ALL
    SELECT 'factures' AS table_name, 'devise' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT devise AS v0 FROM factures))))))
UNION ALL
    SELECT 'factures' AS table_name, 'statut_facture' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT statut_facture AS v0 FROM factures))))))
UNION ALL
    SELECT 'paiements' AS table_name, 'montant_paye' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_paye AS v0 FROM paiements))))))
UNION ALL
    SELECT 'paiements' AS table_name, 'date_paiement' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_paiement AS v0 FROM paiements))))))
UNION ALL
    SELECT 'paiements' AS table_name, 'mode_paiement' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT mode_paiement AS v0 FROM paiements))))))
UNION ALL
    SELECT 'paiements' AS table_name, 'reference_transaction' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT reference_transaction AS v0 FROM paiements))))))
UNION ALL
    SELECT 'impayes' AS table_name, 'client_id' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT client_id AS v0 FROM impayes))))))
UNION ALL
    SELECT 'impayes' AS table_name, 'montant_impaye' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_impaye AS v0 FROM impayes))))))
UNION ALL
    SELECT 'impayes' AS table_name, 'jours_retard' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT jours_retard AS v0 FROM impayes))))))
UNION ALL
    SELECT 'impayes' AS table_name, 'bucket_anciennete' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT bucket_anciennete AS v0 FROM impayes))))))
UNION ALL
    SELECT 'impayes' AS table_name, 'date_constat' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_constat AS v0 FROM impayes))))))
UNION ALL
    SELECT 'relances' AS table_name, 'date_relance' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_relance AS v0 FROM relances))))))
UNION ALL
    SELECT 'relances' AS table_name, 'canal' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT canal AS v0 FROM relances))))))
UNION ALL
    SELECT 'relances' AS table_name, 'type_relance' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT type_relance AS v0 FROM relances))))))
UNION ALL
    SELECT 'relances' AS table_name, 'resultat' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT resultat AS v0 FROM relances))))))
UNION ALL
    SELECT 'relances' AS table_name, 'commentaire' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT commentaire AS v0 FROM relances))))))
UNION ALL
    SELECT 'relances' AS table_name, 'agent' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT agent AS v0 FROM relances))))))
UNION ALL
    SELECT 'dossiers_recouvrement' AS table_name, 'date_ouverture' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_ouverture AS v0 FROM dossiers_recouvrement))))))
UNION ALL
    SELECT 'dossiers_recouvrement' AS table_name, 'montant_total_dette' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_total_dette AS v0 FROM dossiers_recouvrement))))))
UNION ALL
    SELECT 'dossiers_recouvrement' AS table_name, 'agence_recouvrement' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT agence_recouvrement AS v0 FROM dossiers_recouvrement))))))
UNION ALL
    SELECT 'dossiers_recouvrement' AS table_name, 'statut_dossier' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT statut_dossier AS v0 FROM dossiers_recouvrement))))))
UNION ALL
    SELECT 'litiges' AS table_name, 'motif_litige' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT motif_litige AS v0 FROM litiges))))))
UNION ALL
    SELECT 'litiges' AS table_name, 'statut_litige' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT statut_litige AS v0 FROM litiges))))))
UNION ALL
    SELECT 'litiges' AS table_name, 'date_ouverture' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_ouverture AS v0 FROM litiges))))))
UNION ALL
    SELECT 'litiges' AS table_name, 'date_cloture' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_cloture AS v0 FROM litiges))))))
UNION ALL
    SELECT 'litiges' AS table_name, 'montant_conteste' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_conteste AS v0 FROM litiges))))))
UNION ALL
    SELECT 'echeanciers' AS table_name, 'montant_echeance' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant_echeance AS v0 FROM echeanciers))))))
UNION ALL
    SELECT 'echeanciers' AS table_name, 'periodicite' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT periodicite AS v0 FROM echeanciers))))))
UNION ALL
    SELECT 'echeanciers' AS table_name, 'date_premiere_echeance' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_premiere_echeance AS v0 FROM echeanciers))))))
UNION ALL
    SELECT 'echeanciers' AS table_name, 'statut_echeancier' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT statut_echeancier AS v0 FROM echeanciers))))))
UNION ALL
    SELECT 'mouvements_financiers' AS table_name, 'type_mouvement' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT type_mouvement AS v0 FROM mouvements_financiers))))))
UNION ALL
    SELECT 'mouvements_financiers' AS table_name, 'montant' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT montant AS v0 FROM mouvements_financiers))))))
UNION ALL
    SELECT 'mouvements_financiers' AS table_name, 'devise' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT devise AS v0 FROM mouvements_financiers))))))
UNION ALL
    SELECT 'mouvements_financiers' AS table_name, 'date_mouvement' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_mouvement AS v0 FROM mouvements_financiers))))))
UNION ALL
    SELECT 'mouvements_financiers' AS table_name, 'libelle' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT libelle AS v0 FROM mouvements_financiers))))))
UNION ALL
    SELECT 'suspensions_ligne' AS table_name, 'numero_ligne' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT numero_ligne AS v0 FROM suspensions_ligne))))))
UNION ALL
    SELECT 'suspensions_ligne' AS table_name, 'modele_terminal' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        count(*) FILTER (WHERE v5 IS NOT NULL AND v5 <> lower(v5)) AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT modele_terminal AS v0 FROM suspensions_ligne))))))
UNION ALL
    SELECT 'suspensions_ligne' AS table_name, 'motif_suspension' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT motif_suspension AS v0 FROM suspensions_ligne))))))
UNION ALL
    SELECT 'suspensions_ligne' AS table_name, 'date_suspension' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_suspension AS v0 FROM suspensions_ligne))))))
UNION ALL
    SELECT 'suspensions_ligne' AS table_name, 'date_reactivation' AS column_name,
        count(v0) AS n_non_null,
        count(*) FILTER (WHERE v0 IS NOT NULL AND v0 IS DISTINCT FROM v1) AS n_mojibake,
        count(*) FILTER (WHERE v1 IS NOT NULL AND v1 IS DISTINCT FROM v2) AS n_trimmed,
        count(*) FILTER (WHERE v2 IS NOT NULL AND v2 IS DISTINCT FROM v3) AS n_junk_suffix,
        count(*) FILTER (WHERE v3 IS NOT NULL AND v4 IS NULL) AS n_disguised_null,
        count(*) FILTER (WHERE v4 IS NOT NULL AND v4 IS DISTINCT FROM v5) AS n_spaces_collapsed,
        0 AS n_lowercased
    FROM (SELECT v0, v1, v2, v3, v4, regexp_replace(v4, ' {2,}', ' ', 'g') AS v5
        FROM (SELECT v0, v1, v2, v3, CASE WHEN upper(v3) IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED') THEN NULL ELSE v3 END AS v4
            FROM (SELECT v0, v1, v2, trim(regexp_replace(v2, '[#@!]+$', ''), ' ') AS v3
                FROM (SELECT v0, v1, trim(v1, ' ') AS v2
                    FROM (SELECT v0, CASE WHEN v0 = '' OR regexp_matches(v0, '[^\x{00}-\x{FF}]') THEN v0 ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(v0, ''), lambda ch: printf('%02X', unicode(ch))), '')))), v0) END AS v1
                        FROM (SELECT date_reactivation AS v0 FROM suspensions_ligne))))))
