WITH bad_slots AS (
    SELECT
        kind, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS slot, count(*) AS tries,
        count(*) FILTER (http_status IS NULL OR http_status = 429 OR http_status >= 500) AS failed
    FROM responses
    GROUP BY ALL
    HAVING 4 * failed >= 3 * tries
),
series AS (
    SELECT
        *,
        slot - INTERVAL 10 MINUTES * row_number() OVER (PARTITION BY kind ORDER BY slot) AS origin
    FROM bad_slots
)
SELECT
    kind, min(slot) AS starts_at, max(slot) + INTERVAL 10 MINUTES AS ends_at,
    CAST(sum(tries) AS BIGINT) AS responses, CAST(sum(failed) AS BIGINT) AS failures
FROM series
GROUP BY kind, origin
HAVING sum(failed) >= 5
