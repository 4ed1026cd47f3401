WITH sides AS (
    SELECT true AS stored, * FROM latest_details
    UNION ALL BY NAME
    SELECT false AS stored, * EXCLUDE (genres, production_companies) FROM fetched_details
)
SELECT
    id,
    CASE count(*) OVER (PARTITION BY id)
        WHEN 1 THEN if(stored, 'keep', 'insert')
        ELSE if(stored, 'stale', 'update')
    END AS action,
    fetched_at, imdb_id, original_title, budget, revenue, popularity, vote_average, vote_count
FROM sides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, stored DESC) = 1
