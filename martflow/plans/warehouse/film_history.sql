WITH copies AS (
    SELECT id, fetched_at, struct_pack(original_title, imdb_id, budget, revenue, runtime) AS tracked
    FROM film_details
    WHERE id IS NOT NULL
    QUALIFY landing_id = max(landing_id) OVER (PARTITION BY id, fetched_at)
),
starts AS (
    SELECT *
    FROM copies
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT
    id, CAST(row_number() OVER by_time AS INTEGER) AS version, fetched_at AS valid_from,
    lead(fetched_at) OVER by_time AS valid_to, tracked.*
FROM starts
WINDOW by_time AS (PARTITION BY id ORDER BY fetched_at)
