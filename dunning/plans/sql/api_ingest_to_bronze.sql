-- Per feed request: rows landed or the error, the run date and the run status.
WITH RECURSIVE replies AS (
    SELECT run_id, flux, page, count(*) AS attempts,
        arg_min(body, tentative) FILTER (WHERE http_status = 200) AS body,
        arg_max(coalesce(erreur, 'HTTP ' || CAST(http_status AS VARCHAR)), tentative) AS last_error
    FROM api_pages
    GROUP BY run_id, flux, page
),
pages AS (
    SELECT run_id, flux, page, attempts, body, last_error,
        coalesce(body IS NOT NULL AND regexp_matches(body, '^[ \t\r\n]*\{') AND json_valid(body), false) AS ok
    FROM replies
),
described AS (
    SELECT *,
        CASE WHEN ok THEN coalesce(json_extract_string(body, '$.a_page_suivante') = 'true', false) END AS has_next,
        CASE WHEN ok THEN coalesce(json_array_length(json_extract(body, '$.donnees')), 0) END AS n_records
    FROM pages
),
walk AS (
    SELECT run_id, flux, 1 AS page FROM (SELECT DISTINCT run_id, flux FROM api_pages)
    UNION ALL
    SELECT w.run_id, w.flux, w.page + 1
    FROM walk w
    JOIN described d ON d.run_id = w.run_id AND d.flux = w.flux AND d.page = w.page
    WHERE d.ok AND d.has_next
),
reached AS (
    SELECT w.run_id, w.flux, w.page, coalesce(d.attempts, 0) AS attempts, d.n_records, d.has_next,
        coalesce(d.ok, false) AS ok, d.body,
        CASE WHEN d.page IS NULL THEN 'page never fetched'
            WHEN d.ok THEN NULL
            WHEN d.body IS NOT NULL THEN 'reply is not a JSON object'
            ELSE d.last_error END AS error,
        w.page = max(w.page) OVER (PARTITION BY w.run_id, w.flux) AS is_stop
    FROM walk w
    LEFT JOIN described d ON d.run_id = w.run_id AND d.flux = w.flux AND d.page = w.page
),
feeds AS (
    SELECT run_id, flux,
        bool_or(is_stop AND ok AND NOT has_next) AS succeeded,
        sum(n_records) AS n_records,
        max(CASE WHEN is_stop THEN 'page ' || CAST(page AS VARCHAR) || ': ' || coalesce(error, 'no reply') END) AS failure
    FROM reached
    GROUP BY run_id, flux
),
outcomes AS (
    SELECT f.run_id, f.flux,
        CASE WHEN f.succeeded THEN f.n_records END AS lignes,
        CASE WHEN NOT f.succeeded THEN f.failure END AS erreur,
        r.run_date,
        CASE WHEN count(*) FILTER (WHERE NOT f.succeeded) OVER (PARTITION BY f.run_id) = 0 THEN 'OK'
            WHEN count(*) FILTER (WHERE f.succeeded) OVER (PARTITION BY f.run_id) > 0 THEN 'PARTIEL'
            ELSE 'ERREUR' END AS statut
    FROM feeds f
    JOIN (SELECT run_id, CAST(min(fetched_at) AS DATE) AS run_date FROM api_pages GROUP BY run_id) r USING (run_id)
)
SELECT run_id, flux, lignes, erreur, run_date, statut
FROM outcomes
