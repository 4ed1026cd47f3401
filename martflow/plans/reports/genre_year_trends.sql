WITH tags AS (
    SELECT unnest(genre_names) AS genre, release_year, rating FROM films
    WHERE release_year IS NOT NULL
)
SELECT
    genre, release_year, count(*) AS films,
    count(*) / (SELECT count(*) FROM films f WHERE f.release_year = t.release_year) AS share,
    avg(rating) AS mean_rating,
    (
        SELECT avg(r.rating) FROM tags r
        WHERE r.genre = t.genre AND r.release_year BETWEEN t.release_year - 4 AND t.release_year
    ) AS moving_rating
FROM tags t
GROUP BY genre, release_year
