WITH details AS (
    SELECT *
    FROM (
        SELECT false AS added, *, production_companies[1].name AS estudio FROM film_details
        UNION ALL BY NAME
        SELECT
            true AS added, landing_id, fetched_at, film_id AS id,
            doc ->> '$.production_companies[0].name' AS estudio,
            unnest(from_json(doc, '{
                "imdb_id": "VARCHAR", "original_title": "VARCHAR", "vote_average": "DOUBLE",
                "revenue": "BIGINT"
            }'))
        FROM film_responses
        WHERE usable AND kind = 'details'
    )
    WHERE imdb_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, original_title ORDER BY fetched_at DESC, added DESC, landing_id DESC
    ) = 1
),
people AS (
    SELECT *
    FROM (
        SELECT id, fetched_at, false, lead_entry.name, director_entry.name FROM credits
        UNION ALL
        SELECT id, fetched_at, true, lead_entry.name, director_entry.name FROM fetched_credits
    ) AS copies(id, fetched_at, added, protagonista, diretor)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, added DESC) = 1
)
SELECT
    details.id AS id_filme, original_title AS nome_filme, vote_average AS nota, revenue AS receita,
    estudio, protagonista, diretor, qtd_oscar
FROM details
LEFT JOIN people ON people.id = details.id
LEFT JOIN title_wins ON award_title = original_title
