WITH teams AS (
    SELECT director_entry.id AS director_id, lead_entry.id AS lead_id, rating
    FROM films JOIN credits USING (id)
)
SELECT
    director_id, lead_id, count(*) AS films, avg(rating) AS rating_together,
    (
        SELECT avg(o.rating) FROM teams o
        WHERE o.director_id = t.director_id AND o.lead_id IS DISTINCT FROM t.lead_id
    ) AS rating_apart
FROM teams t
WHERE director_id IS NOT NULL AND lead_id IS NOT NULL
GROUP BY director_id, lead_id
HAVING count(*) > 1
