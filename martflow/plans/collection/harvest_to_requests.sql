WITH wanted AS (
    SELECT unnest(['details', 'credits']) AS kind, id, n_providers
    FROM (SELECT id, count(DISTINCT streaming) AS n_providers FROM harvested_list GROUP BY id)
),
done AS (
    SELECT 'details' AS kind, id FROM film_details
    UNION SELECT 'credits', id FROM film_credits
    UNION SELECT kind, film_id FROM fetched
)
SELECT
    kind, id AS id_filme,
    '/movie/' || id || if(kind = 'credits', '/credits?language=en-US', '') AS request, n_providers
FROM wanted ANTI JOIN done USING (kind, id)
