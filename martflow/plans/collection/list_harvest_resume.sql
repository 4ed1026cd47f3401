WITH lengths AS (
    SELECT harvest_date, provider, segment_id, coalesce(max(total_pages), 1) AS announced
    FROM (SELECT DISTINCT harvest_date, provider, segment_id FROM list_responses)
    LEFT JOIN list_pages USING (harvest_date, provider, segment_id)
    GROUP BY ALL
),
expected AS (
    SELECT
        harvest_date, provider, segment_id,
        CAST(unnest(generate_series(1, least(greatest(announced, 1), 500))) AS INTEGER) AS page
    FROM lengths
)
SELECT
    harvest_date, provider, segment_id, page, count(DISTINCT r.landing_id) AS attempts,
    first(r.http_status ORDER BY r.fetched_at DESC, r.landing_id DESC) AS last_status
FROM (SELECT * FROM expected EXCEPT SELECT harvest_date, provider, segment_id, page FROM list_pages)
LEFT JOIN list_responses r USING (harvest_date, provider, segment_id, page)
GROUP BY ALL
