WITH RECURSIVE reached (person, degrees) USING KEY (person) AS (
    (SELECT person, 0 FROM cast_members GROUP BY person ORDER BY count(*) DESC, person LIMIT 1)
    UNION ALL
    SELECT DISTINCT b.person, r.degrees + 1
    FROM reached r
    JOIN cast_members a ON a.person = r.person
    JOIN cast_members b ON b.film = a.film
    WHERE b.person NOT IN (SELECT person FROM recurring.reached)
)
SELECT person AS person_id, degrees
FROM (SELECT DISTINCT person FROM cast_members) LEFT JOIN reached USING (person)
