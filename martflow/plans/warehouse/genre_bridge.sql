SELECT id AS id_filme, genre.name AS nome_do_genero
FROM (SELECT id, unnest(genres) AS genre FROM titled_films)
