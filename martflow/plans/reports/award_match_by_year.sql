SELECT id AS id_filme, original_title AS nome_filme, count(*) AS qtd_oscar
FROM (
    SELECT f.id, f.original_title
    FROM (
        SELECT row_number() OVER () AS win, award_title, TRY_CAST(award_year AS INTEGER) AS year
        FROM wins
        WHERE regexp_full_match(award_year, '[0-9]{4}')
    ) w
    JOIN films f
        ON trim(regexp_replace(lower(f.original_title), ' +', ' ', 'g'), ' ')
            = trim(regexp_replace(lower(w.award_title), ' +', ' ', 'g'), ' ')
        AND abs(f.release_year - w.year) <= 1
    QUALIFY row_number() OVER (PARTITION BY win ORDER BY abs(f.release_year - w.year), f.id) = 1
)
GROUP BY ALL
