WITH details AS (
    SELECT id, imdb_id, original_title, production_companies[1].name AS estudio
    FROM fetched_details
    UNION ALL
    SELECT id, imdb_id, original_title, production_companies[1].name
    FROM latest_details ANTI JOIN fetched_details USING (id)
),
people AS (
    SELECT id, lead_entry.name AS protagonista, director_entry.name AS diretor
    FROM fetched_credits
    UNION ALL
    SELECT id, lead_entry.name, director_entry.name
    FROM credits ANTI JOIN fetched_credits USING (id)
)
SELECT
    id AS id_filme, id_streaming, valor_streaming, original_title AS nome_filme, estudio,
    protagonista, diretor, qtd_oscar
FROM (SELECT DISTINCT id, streaming AS id_streaming FROM harvested_list)
JOIN details USING (id)
LEFT JOIN people USING (id)
LEFT JOIN providers USING (id_streaming)
LEFT JOIN title_wins ON award_title = original_title
WHERE imdb_id IS NOT NULL
