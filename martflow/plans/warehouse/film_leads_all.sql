WITH leads AS (
    SELECT id, entry.name
    FROM (SELECT id, unnest("cast") AS entry FROM film_credits)
    WHERE entry."order" = 0
)
SELECT
    f.id AS id_filme, f.original_title AS nome_filme, l.name AS protagonista,
    count(l.id) OVER (PARTITION BY f.landing_id) AS lead_rows
FROM titled_films f LEFT JOIN leads l ON l.id = f.id
