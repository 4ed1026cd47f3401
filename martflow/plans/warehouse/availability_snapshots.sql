WITH copies AS (
    SELECT id, fetched_at, false AS refetched, landing_id, original_title, vote_average, vote_count
    FROM film_details
    UNION ALL
    SELECT
        film_id, fetched_at, true, landing_id, doc ->> 'original_title',
        CAST(doc ->> 'vote_average' AS DOUBLE), CAST(doc ->> 'vote_count' AS BIGINT)
    FROM film_responses
    WHERE kind = 'details' AND usable
)
SELECT
    o.harvest_date, o.provider AS id_streaming, o.id AS id_filme, c.fetched_at,
    c.original_title AS nome_filme, c.vote_average AS nota, c.vote_count
FROM (SELECT DISTINCT harvest_date, provider, id FROM page_results WHERE id IS NOT NULL) o
LEFT JOIN copies c ON c.id = o.id AND CAST(c.fetched_at AS DATE) <= o.harvest_date
QUALIFY row_number() OVER (
    PARTITION BY o.harvest_date, o.provider, o.id
    ORDER BY c.fetched_at DESC, c.refetched DESC, c.landing_id DESC
) = 1
