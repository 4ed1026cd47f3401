SELECT
    kind, film_id, count(*) AS attempts, count(*) FILTER (NOT usable) AS failures,
    max(fetched_at) FILTER (NOT usable) AS last_failed_at,
    first(http_status ORDER BY fetched_at DESC, landing_id DESC) FILTER (NOT usable) AS last_status,
    bool_or(usable) AS has_document
FROM film_responses
GROUP BY kind, film_id
HAVING failures > 0
