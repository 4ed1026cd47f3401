SELECT *, least(row_count, 10) AS preview_rows
FROM (
    SELECT
        'lista_filmes' AS table_name, 'columnar' AS storage, count(*) AS row_count,
        count(_c0) AS filled_keys
    FROM film_list
    UNION ALL SELECT 'oscar', 'columnar', count(*), count(_c0) FROM award_nominations
    UNION ALL SELECT 'd_filmes', 'json', count(*), count(id) FROM film_details
    UNION ALL SELECT 'd_creditos', 'json', count(*), count(id) FROM film_credits
)
