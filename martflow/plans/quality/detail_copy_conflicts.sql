SELECT
    id, field, count(*) AS copies,
    count(DISTINCT value) + CAST(count(value) < count(*) AS BIGINT) AS variants,
    count(*) - count(value) AS null_copies
FROM (
    SELECT
        id,
        unnest([
            'imdb_id', 'original_title', 'release_date', 'runtime', 'budget', 'revenue',
            'vote_average'
        ]) AS field,
        unnest([
            imdb_id, original_title, release_date, runtime::VARCHAR, budget::VARCHAR,
            revenue::VARCHAR, if(vote_average = 0, '0', vote_average::VARCHAR)
        ]) AS value
    FROM film_details
    WHERE id IS NOT NULL
)
GROUP BY id, field
HAVING variants > 1
