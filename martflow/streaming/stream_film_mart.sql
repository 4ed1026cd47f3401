SELECT
    id AS id_filme, original_title AS nome_filme, vote_average AS nota,
    production_companies[1].name AS estudio, lead_entry.name AS protagonista,
    director_entry.name AS diretor, qtd_oscar
FROM fetched_details
LEFT JOIN fetched_credits USING (id)
LEFT JOIN title_wins ON award_title = original_title
WHERE imdb_id IS NOT NULL
