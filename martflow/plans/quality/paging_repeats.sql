SELECT
    harvest_date, provider, segment_id, id, count(*) AS occurrences, min(page) AS first_page,
    max(page) AS last_page
FROM page_results
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
