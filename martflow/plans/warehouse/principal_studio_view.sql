SELECT id AS id_filme, estudio, len(production_companies) AS n_studios
FROM films
WHERE len(production_companies) > 0
