WITH announcements AS (
    SELECT harvest_date, provider, CAST(sum(total_results) AS BIGINT) AS announced
    FROM (
        SELECT *
        FROM list_pages
        QUALIFY row_number() OVER (
            PARTITION BY harvest_date, provider, segment_id
            ORDER BY fetched_at DESC, landing_id DESC
        ) = 1
    )
    GROUP BY ALL
)
SELECT
    harvest_date, provider, announced, count(id) AS landed, count(DISTINCT id) AS distinct_films,
    announced - count(id) AS gap, coalesce(announced = count(id), false) AS agrees
FROM (SELECT DISTINCT harvest_date, provider FROM list_responses)
LEFT JOIN announcements USING (harvest_date, provider)
LEFT JOIN page_results USING (harvest_date, provider)
GROUP BY harvest_date, provider, announced
