SELECT
    provider, entry.id AS id, min(harvest_date) AS first_harvest, max(harvest_date) AS last_harvest,
    count(DISTINCT landing_id) AS sightings,
    first(entry.title ORDER BY fetched_at DESC, landing_id DESC, place) AS title
FROM (
    SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS place FROM list_answers
)
WHERE entry.id IS NOT NULL
GROUP BY ALL
