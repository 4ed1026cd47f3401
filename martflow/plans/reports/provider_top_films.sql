SELECT
    id_streaming, genre,
    CAST(row_number() OVER (
        PARTITION BY id_streaming, genre ORDER BY vote_average DESC, vote_count DESC, id
    ) AS INTEGER) AS place,
    id AS id_filme, original_title AS nome_filme, vote_average AS nota, vote_count
FROM (SELECT *, unnest(genre_names) AS genre FROM films) JOIN offers USING (id)
WHERE vote_average IS NOT NULL AND vote_count >= 50
QUALIFY place <= 10
