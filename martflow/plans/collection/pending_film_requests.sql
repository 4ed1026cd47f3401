WITH wanted AS (
    SELECT DISTINCT _c0 AS id_filme FROM film_list WHERE _c0 <> 'id'
),
done AS (
    SELECT 'details' AS kind, id FROM film_details
    UNION SELECT 'credits', id FROM film_credits
    UNION SELECT kind, film_id FROM fetched
)
SELECT
    kind, id_filme,
    '/movie/' || id_filme || if(kind = 'credits', '/credits?language=en-US', '') AS request
FROM (
    SELECT unnest(['details', 'credits']) AS kind, id_filme FROM wanted
    EXCEPT
    SELECT kind, CAST(id AS VARCHAR) FROM done
)
