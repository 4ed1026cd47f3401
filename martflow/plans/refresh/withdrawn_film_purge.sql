WITH answers AS (
    SELECT film_id, fetched_at AS withdrawn_at, http_status
    FROM film_responses
    WHERE kind = 'details' AND (usable OR http_status = 404)
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, landing_id DESC) = 1
)
SELECT
    film_id AS id_filme, withdrawn_at,
    (SELECT count(*) FROM film_list WHERE _c0 = CAST(film_id AS VARCHAR)) AS list_rows,
    (SELECT count(*) FROM film_details WHERE id = film_id) AS detail_rows,
    (SELECT count(*) FROM film_credits WHERE id = film_id) AS credit_rows
FROM answers ANTI JOIN film_details ON id = film_id AND fetched_at > withdrawn_at
WHERE http_status = 404
