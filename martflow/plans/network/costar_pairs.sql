WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY person) AS films FROM cast_members
)
SELECT
    a.person AS person_a, b.person AS person_b, count(*) AS shared_films, a.films AS films_a,
    b.films AS films_b
FROM counted a JOIN counted b ON b.film = a.film AND b.person > a.person
GROUP BY ALL
HAVING count(*) > 1
