SELECT
    film_id AS id, entry.key AS field, fetched_at,
    CASE coalesce(json_type(entry.value), 'NULL')
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    coalesce(CAST(entry.value AS VARCHAR), 'null') AS value_json
FROM (
    SELECT film_id, fetched_at, unnest(map_entries(CAST(doc AS MAP(VARCHAR, JSON)))) AS entry
    FROM fetched
    WHERE kind = 'details'
)
WHERE entry.key NOT IN (
    'id', 'imdb_id', 'original_title', 'title', 'original_language', 'overview', 'release_date',
    'runtime', 'budget', 'revenue', 'popularity', 'vote_average', 'vote_count', 'poster_path',
    'genres', 'production_companies'
)
