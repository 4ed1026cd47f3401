SELECT landing_id, film_id, fetched_at
FROM film_responses d
WHERE kind = 'details' AND usable AND NOT EXISTS (
    FROM film_responses c
    WHERE c.kind = 'credits' AND c.usable AND c.film_id = d.film_id
        AND abs(epoch_us(c.fetched_at) - epoch_us(d.fetched_at)) <= 86400000000
)
