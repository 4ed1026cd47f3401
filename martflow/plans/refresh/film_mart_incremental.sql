WITH early_films AS (
    SELECT *
    FROM film_details
    WHERE id IS NOT NULL AND imdb_id IS NOT NULL AND fetched_at < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_id DESC) = 1
),
early_credits AS (
    SELECT *
    FROM film_credits
    WHERE fetched_at < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_id DESC) = 1
),
first_build AS (
    SELECT
        id, original_title, vote_average, revenue, production_companies[1].name AS estudio,
        list_filter("cast", lambda c: c."order" = 0)[1].name AS protagonista,
        list_filter(crew, lambda c: c.department = 'Directing' AND c.job = 'Director')[1].name
            AS diretor
    FROM early_films LEFT JOIN early_credits USING (id)
),
rebuilt AS (
    SELECT
        id AS id_filme, original_title AS nome_filme, vote_average AS nota, revenue AS receita,
        estudio, lead_entry.name AS protagonista, director_entry.name AS diretor
    FROM films LEFT JOIN credits USING (id)
)
SELECT
    *,
    CASE
        WHEN id_filme NOT IN (SELECT id FROM first_build) THEN 'new'
        WHEN id_filme IN (SELECT id FROM (FROM first_build INTERSECT FROM rebuilt)) THEN 'same'
        ELSE 'changed'
    END AS outcome
FROM rebuilt
