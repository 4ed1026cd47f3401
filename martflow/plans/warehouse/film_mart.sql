SELECT
    f.original_title AS nome_filme, f.id AS id_filme, f.imdb_id, f.title, f.original_language,
    f.overview AS sinopse, f.release_date AS data_lancamento, f.runtime AS duracao,
    f.budget AS orcamento, f.revenue AS receita, f.popularity AS popularidade,
    f.vote_average AS nota, f.vote_count, f.poster_path,
    f.production_companies[1].name AS estudio,
    c.lead_entry.name AS protagonista, c.director_entry.name AS diretor, w.qtd_oscar
FROM titled_films f
LEFT JOIN credits c ON c.id = f.id
LEFT JOIN title_wins w ON w.award_title = f.original_title
