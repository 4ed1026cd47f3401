SELECT
    id, fetched_at, imdb_id, original_title, overview, release_date, runtime, budget, revenue,
    popularity, vote_average, CAST(len(genres) AS INTEGER) AS n_genres,
    CAST(len(production_companies) AS INTEGER) AS n_companies
FROM fetched_details
