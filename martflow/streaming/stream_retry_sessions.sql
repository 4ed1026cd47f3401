WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER by_time + INTERVAL 10 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM detail_responses)
    WINDOW by_time AS (PARTITION BY film_id ORDER BY fetched_at)
)
SELECT
    film_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY film_id ORDER BY fetched_at) AS burst
    FROM marked
)
GROUP BY film_id, burst
