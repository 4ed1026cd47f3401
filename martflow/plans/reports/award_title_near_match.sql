-- DuckDB counts edits in bytes, so each pair's code points are first respelt as single bytes.
WITH unmatched AS (
    SELECT award_title, award_year, count(*) AS wins
    FROM wins ANTI JOIN films ON original_title = award_title
    GROUP BY ALL
),
pairs AS (
    SELECT
        award_title, award_year, id, original_title,
        regexp_extract_all(lower(award_title), '(?s).') AS wanted,
        regexp_extract_all(lower(original_title), '(?s).') AS offered,
        list_sort(list_distinct(wanted || offered)) AS letters
    FROM unmatched JOIN films ON left(release_date, 4) = award_year
    WHERE abs(length(lower(award_title)) - length(lower(original_title))) <= 2
),
near AS (
    SELECT *, levenshtein(
        array_to_string(['>'] || [chr(list_position(letters, c)::INT) FOR c IN wanted], ''),
        array_to_string(['>'] || [chr(list_position(letters, c)::INT) FOR c IN offered], '')
    ) AS distance
    FROM pairs
)
SELECT
    award_title, award_year, wins, id AS id_filme, original_title AS nome_filme,
    CAST(distance AS INTEGER) AS distance
FROM unmatched LEFT JOIN (SELECT * FROM near WHERE distance <= 2) USING (award_title, award_year)
QUALIFY row_number() OVER (PARTITION BY award_title, award_year ORDER BY distance, id) = 1
