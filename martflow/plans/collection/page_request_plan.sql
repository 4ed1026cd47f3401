SELECT
    harvest_date, provider, segment_id, CAST(number AS INTEGER) AS page,
    concat(
        '/discover/movie?page=', number, '&watch_region=BR&with_watch_providers=', provider,
        '&segment=', segment_id
    ) AS request,
    total_pages > 500 AS over_ceiling
FROM (
    SELECT *, unnest(generate_series(1, least(total_pages, 500))) AS number
    FROM list_pages
    WHERE page = 1 AND total_pages >= 1
)
