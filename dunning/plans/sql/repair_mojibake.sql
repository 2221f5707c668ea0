-- Reminder comments with one round of UTF-8-read-as-Latin-1 undone where possible.
SELECT relance_id, depot_ts, commentaire,
    CASE WHEN commentaire = '' OR regexp_matches(commentaire, '[^\x{00}-\x{FF}]') THEN commentaire
        ELSE coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(commentaire, ''),
            lambda ch: printf('%02X', unicode(ch))), '')))), commentaire) END AS commentaire_repare
FROM relances
