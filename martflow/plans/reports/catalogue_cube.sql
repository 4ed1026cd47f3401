WITH entries AS (
    SELECT
        id, rating, id_streaming,
        unnest(if(len(genre_names) > 0, genre_names, ['unknown'])) AS genre,
        if(release_year IS NULL, 'unknown', release_date[1:3] || '0') AS decade
    FROM films JOIN offers USING (id)
)
SELECT id_streaming, genre, decade, count(*) AS films, avg(rating) AS mean_rating
FROM (
    SELECT id, rating, id_streaming, genre, decade
    FROM entries
    GROUP BY id, rating, CUBE (id_streaming, genre, decade)
)
GROUP BY ALL
