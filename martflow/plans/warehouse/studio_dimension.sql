WITH entries AS (
    SELECT film, release_year, place, e.id AS studio_id, e.name, e.origin_country
    FROM (
        SELECT
            id AS film, release_year, unnest(production_companies) AS e,
            generate_subscripts(production_companies, 1) AS place
        FROM films
    )
    WHERE e.id IS NOT NULL
),
names AS (
    SELECT studio_id, name AS estudio
    FROM entries
    WHERE name IS NOT NULL
    GROUP BY studio_id, name
    QUALIFY row_number() OVER (PARTITION BY studio_id ORDER BY count(*) DESC, name) = 1
),
countries AS (
    SELECT studio_id, origin_country AS country
    FROM entries
    WHERE origin_country IS NOT NULL
    GROUP BY studio_id, origin_country
    QUALIFY row_number() OVER (PARTITION BY studio_id ORDER BY count(*) DESC, origin_country) = 1
)
SELECT
    studio_id, estudio, country AS origin_country, count(DISTINCT film) AS films,
    count(*) FILTER (place = 1) AS principal_films,
    min(release_year) AS first_year, max(release_year) AS last_year
FROM entries
LEFT JOIN names USING (studio_id)
LEFT JOIN countries USING (studio_id)
GROUP BY studio_id, estudio, country
