WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY film) AS size FROM cast_members QUALIFY size >= 5
)
SELECT
    a.film AS film_a, b.film AS film_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON b.person = a.person AND b.film > a.film
GROUP BY a.film, b.film, a.size, b.size
HAVING jaccard >= 0.5
