WITH offered AS (
    SELECT id, harvest_date, max(popularity) AS popularity
    FROM page_results
    WHERE id IS NOT NULL AND harvest_date = (SELECT max(harvest_date) FROM list_responses)
    GROUP BY ALL
),
answers AS (
    SELECT id, fetched_at FROM film_details
    UNION ALL
    SELECT film_id, fetched_at
    FROM film_responses
    WHERE kind = 'details' AND (usable OR http_status = 404)
)
SELECT
    id, popularity, max(fetched_at) AS checked_at,
    CAST(harvest_date - CAST(max(fetched_at) AS DATE) AS INTEGER) AS age_days,
    '/movie/' || id AS request
FROM offered
LEFT JOIN answers USING (id)
GROUP BY id, harvest_date, popularity
HAVING age_days IS NULL OR age_days > 30
