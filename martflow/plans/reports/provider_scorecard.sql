SELECT
    p.id_streaming, p.nome_streaming, count(o.id) AS offered,
    count(*) FILTER (o.providers = 1) AS exclusives, count(w.qtd_oscar) AS award_winners,
    avg(f.rating) AS mean_rating, p.valor_streaming / nullif(count(o.id), 0) AS price_per_film
FROM providers p
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY id) AS providers FROM offers) o
    ON o.id_streaming = p.id_streaming
LEFT JOIN films f ON f.id = o.id
LEFT JOIN title_wins w ON w.award_title = f.original_title
GROUP BY p.id_streaming, p.nome_streaming, p.valor_streaming
