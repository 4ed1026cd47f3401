SELECT
    o.id AS id_filme, o.id_streaming, p.nome_streaming, p.valor_streaming,
    f.id IS NOT NULL AS has_film, f.original_title AS nome_filme, f.vote_average AS nota,
    f.popularity AS popularidade, f.budget AS orcamento, f.revenue AS receita, w.qtd_oscar
FROM offers o
LEFT JOIN providers p ON p.id_streaming = o.id_streaming
LEFT JOIN films f ON f.id = o.id
LEFT JOIN title_wins w ON w.award_title = f.original_title
