SELECT
    count(*) AS n_rows,
    count(COLUMNS('^(id|imdb_id|genres|original_title|budget|release_date)$')) AS 'n_\1'
FROM (SELECT id, imdb_id, genres, original_title, budget, release_date FROM film_details)
