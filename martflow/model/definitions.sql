-- The model's definitions as common table expressions, for the SQL statements beside the jobs.
films AS (
    SELECT
        *,
        list_distinct(list_transform(coalesce(genres, []), lambda g: g.name)) AS genre_names,
        CASE WHEN regexp_full_match(release_date[1:4], '[0-9]{4}')
            THEN CAST(release_date[1:4] AS INTEGER) END AS release_year,
        CASE WHEN vote_count > 0 THEN vote_average END AS rating,
        production_companies[1].name AS estudio
    FROM film_details
    WHERE id IS NOT NULL AND imdb_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_id DESC) = 1
),
titled_films AS (
    SELECT *
    FROM film_details
    WHERE imdb_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, original_title ORDER BY fetched_at DESC, landing_id DESC
    ) = 1
),
latest_details AS (
    SELECT *
    FROM film_details
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_id DESC) = 1
),
credits AS (
    SELECT
        *,
        list_filter("cast", lambda c: c."order" = 0)[1] AS lead_entry,
        list_filter(crew, lambda c: c.department = 'Directing' AND c.job = 'Director')[1]
            AS director_entry
    FROM film_credits
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_id DESC) = 1
),
cast_members AS (
    SELECT DISTINCT id AS film, entry.id AS person
    FROM (SELECT id, unnest("cast") AS entry FROM credits)
    WHERE entry.id IS NOT NULL
),
listings AS (
    SELECT TRY_CAST(_c0 AS BIGINT) AS id, _c1 AS title, _c2 AS streaming
    FROM film_list
    WHERE _c2 IS NOT NULL AND regexp_full_match(_c0, '[1-9][0-9]{0,17}')
),
offers AS (
    SELECT DISTINCT id, streaming AS id_streaming FROM listings
),
wins AS (
    SELECT _c5 AS award_title, _c0 AS award_year
    FROM award_nominations
    WHERE _c6 <> 'False' AND _c6 <> 'winner' AND _c5 <> 'null'
),
title_wins AS (
    SELECT award_title, count(*) AS qtd_oscar FROM wins GROUP BY award_title
),
responses AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END
        END AS doc
    FROM (
        SELECT DISTINCT 'list' AS kind, * FROM list_responses
        UNION ALL BY NAME
        SELECT DISTINCT 'details' AS kind, * FROM detail_responses
        UNION ALL BY NAME
        SELECT DISTINCT 'credits' AS kind, * FROM credit_responses
    )
),
list_answers AS (
    SELECT
        landing_id, fetched_at, harvest_date, provider, segment_id, page,
        CAST(doc ->> 'total_pages' AS INTEGER) AS total_pages,
        CAST(doc ->> 'total_results' AS BIGINT) AS total_results,
        from_json(doc -> 'results', '[{
            "id": "BIGINT", "title": "VARCHAR", "original_language": "VARCHAR",
            "release_date": "VARCHAR", "genre_ids": ["BIGINT"], "popularity": "DOUBLE",
            "vote_average": "DOUBLE"
        }]') AS results
    FROM responses
    WHERE kind = 'list' AND json_type(doc, '$.results') = 'ARRAY'
),
list_pages AS (
    SELECT *
    FROM list_answers
    QUALIFY row_number() OVER (
        PARTITION BY harvest_date, provider, segment_id, page
        ORDER BY fetched_at DESC, landing_id DESC
    ) = 1
),
page_results AS (
    SELECT harvest_date, provider, segment_id, page, CAST(place AS INTEGER) AS position, entry.*
    FROM (
        SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS place
        FROM list_pages
    )
),
harvests AS (
    SELECT harvest_date, row_number() OVER (ORDER BY harvest_date) AS harvest
    FROM (SELECT DISTINCT harvest_date FROM list_responses)
),
harvested_list AS (
    SELECT id, title, provider AS streaming
    FROM page_results
    WHERE id IS NOT NULL AND harvest_date = (SELECT max(harvest_date) FROM list_responses)
),
film_responses AS (
    SELECT
        *,
        coalesce(http_status = 200 AND TRY_CAST(doc ->> 'id' AS BIGINT) = film_id, false) AS usable
    FROM responses
    WHERE kind <> 'list'
),
fetched AS (
    SELECT *
    FROM film_responses
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY kind, film_id ORDER BY fetched_at DESC, landing_id DESC
    ) = 1
),
fetched_details AS (
    SELECT landing_id, fetched_at, unnest(from_json(doc, '{
        "id": "BIGINT", "imdb_id": "VARCHAR", "original_title": "VARCHAR", "overview": "VARCHAR",
        "release_date": "VARCHAR", "runtime": "BIGINT", "budget": "BIGINT", "revenue": "BIGINT",
        "popularity": "DOUBLE", "vote_average": "DOUBLE", "vote_count": "BIGINT",
        "genres": [{"name": "VARCHAR"}], "production_companies": [{"name": "VARCHAR"}]
    }'))
    FROM fetched
    WHERE kind = 'details'
),
fetched_credits AS (
    SELECT
        *,
        list_filter("cast", lambda c: c."order" = 0)[1] AS lead_entry,
        list_filter(crew, lambda c: c.department = 'Directing' AND c.job = 'Director')[1]
            AS director_entry
    FROM (
        SELECT fetched_at, unnest(from_json(doc, '{
            "id": "BIGINT",
            "cast": [{"id": "BIGINT", "name": "VARCHAR", "order": "INTEGER"}],
            "crew": [{"id": "BIGINT", "name": "VARCHAR", "department": "VARCHAR", "job": "VARCHAR"}]
        }'))
        FROM fetched
        WHERE kind = 'credits'
    )
)
