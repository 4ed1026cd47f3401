WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM film_details a JOIN film_details b USING (imdb_id)
    WHERE imdb_id <> '' AND a.id <> b.id
    UNION
    SELECT a.id, b.id
    FROM film_details a JOIN film_details b USING (original_title, release_date, runtime)
    WHERE original_title <> '' AND release_date <> '' AND runtime > 0 AND a.id <> b.id
),
reachable (id, reached) AS (
    SELECT id, id FROM film_details WHERE id IS NOT NULL
    UNION
    SELECT id, other FROM reachable JOIN links ON one = reached
)
SELECT id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
