WITH presence AS (
    SELECT DISTINCT id, provider, harvest
    FROM page_results JOIN harvests USING (harvest_date)
    WHERE id IS NOT NULL
),
before AS (
    SELECT id, provider, harvest + 1 AS harvest FROM presence
)
SELECT
    now.harvest_date, previous.harvest_date AS previous_harvest, gone.provider AS from_provider,
    come.provider AS to_provider, count(*) AS films
FROM (FROM before EXCEPT FROM presence) gone
JOIN (FROM presence EXCEPT FROM before) come ON come.id = gone.id AND come.harvest = gone.harvest
JOIN harvests now ON now.harvest = gone.harvest
JOIN harvests previous ON previous.harvest = gone.harvest - 1
GROUP BY ALL
