WITH delays AS (
    SELECT
        kind, CAST(fetched_at AS DATE) AS fetch_date,
        epoch_us(max(fetched_at) OVER (PARTITION BY kind ORDER BY landing_id))
            - epoch_us(fetched_at) AS microseconds
    FROM responses
)
SELECT
    kind, fetch_date, count(*) AS responses, count(*) FILTER (microseconds > 0) AS late,
    count(*) FILTER (microseconds > 86400000000) AS over_a_day_late,
    max(microseconds) // 1000000 AS longest_delay_seconds
FROM delays
GROUP BY ALL
