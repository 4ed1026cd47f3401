WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS films, count(DISTINCT id) OVER () AS tagged
    FROM (SELECT id, unnest(genre_names) AS genre FROM films)
)
SELECT
    a.genre AS genre_a, b.genre AS genre_b, count(*) AS together, count(*) / a.films AS confidence,
    (count(*) / a.films) / (b.films / b.tagged) AS lift
FROM tags a JOIN tags b ON b.id = a.id AND b.genre <> a.genre
GROUP BY a.genre, b.genre, a.films, b.films, b.tagged
