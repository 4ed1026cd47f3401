WITH presence AS (
    SELECT
        provider, harvest, lag(harvest) OVER by_harvest AS seen_before,
        lead(harvest) OVER by_harvest AS seen_next
    FROM (SELECT DISTINCT id, provider, harvest_date FROM page_results WHERE id IS NOT NULL)
    JOIN harvests USING (harvest_date)
    WINDOW by_harvest AS (PARTITION BY id, provider ORDER BY harvest)
)
SELECT
    g.provider, h.harvest_date,
    count(*) FILTER (p.harvest = h.harvest) AS films,
    count(*) FILTER (p.harvest = h.harvest AND seen_before IS DISTINCT FROM h.harvest - 1) AS added,
    count(*) FILTER (p.harvest = h.harvest - 1 AND seen_next IS DISTINCT FROM h.harvest) AS removed,
    count(*) FILTER (p.harvest = h.harvest AND seen_before < h.harvest - 1) AS returned
FROM (SELECT DISTINCT provider FROM list_responses) g
JOIN harvests h ON true
LEFT JOIN presence p ON p.provider = g.provider
GROUP BY g.provider, h.harvest_date
