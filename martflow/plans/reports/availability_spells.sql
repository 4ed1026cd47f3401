SELECT
    id, provider, min(harvest_date) AS first_harvest, max(harvest_date) AS last_harvest,
    count(*) AS harvests, max(harvest) = (SELECT max(harvest) FROM harvests) AS is_current
FROM (
    SELECT *, harvest - row_number() OVER (PARTITION BY id, provider ORDER BY harvest) AS spell
    FROM (SELECT DISTINCT id, provider, harvest_date FROM page_results WHERE id IS NOT NULL)
    JOIN harvests USING (harvest_date)
)
GROUP BY id, provider, spell
