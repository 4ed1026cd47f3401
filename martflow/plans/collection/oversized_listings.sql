SELECT
    harvest_date, provider, segment_id, max(total_pages) AS total_pages,
    max(total_results) AS total_results, max(total_pages) - 500 AS pages_out_of_reach,
    CAST(ceil(max(total_pages) / 500) AS BIGINT) AS segments_needed
FROM list_pages
GROUP BY ALL
HAVING max(list_pages.total_pages) > 500
