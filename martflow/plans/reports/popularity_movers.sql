WITH peaks AS (
    SELECT provider, harvest_date, harvest, id, max(popularity) AS popularity
    FROM page_results JOIN harvests USING (harvest_date)
    GROUP BY ALL
)
SELECT
    n.provider, n.harvest_date,
    CAST(row_number() OVER (
        PARTITION BY n.provider, n.harvest_date ORDER BY n.popularity / p.popularity DESC, n.id
    ) AS INTEGER) AS place,
    n.id, n.popularity, p.popularity AS previous_popularity, n.popularity / p.popularity AS growth
FROM peaks n
JOIN peaks p ON p.provider = n.provider AND p.id = n.id AND p.harvest = n.harvest - 1
WHERE p.popularity > 0 AND n.popularity > p.popularity
QUALIFY place <= 20
