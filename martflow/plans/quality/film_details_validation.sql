SELECT
    landing_id, id, nullif(d.imdb_id, '') AS imdb_id,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND release_date >= '1800' THEN TRY_CAST(release_date AS DATE) END AS release_day,
    if(d.budget > 0, d.budget, NULL) AS budget,
    if(d.revenue > 0, d.revenue, NULL) AS revenue,
    if(d.runtime > 0, d.runtime, NULL) AS runtime,
    concat_ws(
        ',',
        if(id IS NULL, 'no_id', NULL),
        if(coalesce(original_title, '') = '', 'no_title', NULL),
        if(release_date <> '' AND release_day IS NULL, 'bad_date', NULL),
        if(d.budget < 0 OR d.revenue < 0 OR d.runtime < 0, 'negative_figure', NULL),
        if(vote_average < 0 OR vote_average > 10, 'bad_rating', NULL)
    ) AS problems
FROM film_details d
