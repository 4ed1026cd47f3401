WITH entries AS (
    SELECT id, e.id AS person_id, e.name, true AS acts, e."order" = 0 AS leads, false AS directs
    FROM (SELECT id, unnest("cast") AS e FROM credits)
    UNION ALL
    SELECT id, e.id, e.name, false, false, e.department = 'Directing' AND e.job = 'Director'
    FROM (SELECT id, unnest(crew) AS e FROM credits)
),
names AS (
    SELECT person_id, name
    FROM entries
    WHERE name IS NOT NULL
    GROUP BY person_id, name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1
)
SELECT
    e.person_id, n.name AS person_name, count(DISTINCT e.id) AS credited,
    count(DISTINCT e.id) FILTER (acts) AS acted, count(DISTINCT e.id) FILTER (leads) AS led,
    count(DISTINCT e.id) FILTER (directs) AS directed,
    min(f.release_year) AS first_year, max(f.release_year) AS last_year
FROM entries e
LEFT JOIN names n ON n.person_id = e.person_id
LEFT JOIN films f ON f.id = e.id
WHERE e.person_id IS NOT NULL
GROUP BY e.person_id, n.name
