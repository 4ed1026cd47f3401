SELECT id, count(*) AS count
FROM (SELECT id, unnest(genres) FROM titled_films)
GROUP BY id
