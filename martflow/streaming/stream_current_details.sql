SELECT id, fetched_at, imdb_id, original_title, popularity, vote_average, vote_count, revenue
FROM fetched_details d
WHERE NOT EXISTS (
    FROM detail_responses r
    WHERE r.film_id = d.id AND r.http_status = 404
        AND (r.fetched_at, r.landing_id) > (d.fetched_at, d.landing_id)
)
