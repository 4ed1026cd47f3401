SELECT
    id, count(*) FILTER (origin = 'list') AS n_providers,
    count(*) FILTER (origin = 'details') AS detail_copies,
    count(*) FILTER (origin = 'credits') AS credit_copies
FROM (
    SELECT id, 'list' AS origin FROM offers
    UNION ALL SELECT id, 'details' FROM film_details
    UNION ALL SELECT id, 'credits' FROM film_credits
)
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT origin) < 3
