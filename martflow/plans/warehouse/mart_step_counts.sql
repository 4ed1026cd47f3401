WITH enriched AS (
    SELECT c.lead_entry.name AS protagonista, c.director_entry.name AS diretor
    FROM titled_films f LEFT JOIN credits c ON c.id = f.id
)
SELECT 'read' AS step, count(*) AS row_count FROM film_details
UNION ALL
SELECT 'deduplicated', count(*) FROM (SELECT DISTINCT id, original_title FROM film_details)
UNION ALL
SELECT 'filtered', count(*) FROM titled_films
UNION ALL
SELECT 'enriched', count(*) FROM enriched
UNION ALL
SELECT 'with_lead', count(protagonista) FROM enriched
UNION ALL
SELECT 'with_director', count(diretor) FROM enriched
