WITH directors AS (
    SELECT DISTINCT id, entry.id AS person_id
    FROM (SELECT id, unnest(crew) AS entry FROM credits)
    WHERE entry.department = 'Directing' AND entry.job = 'Director' AND entry.id IS NOT NULL
)
SELECT
    person_id, count(*) AS films,
    sum(rating * vote_count) / sum(vote_count) FILTER (rating IS NOT NULL) AS weighted_rating,
    CAST(sum(if(revenue > 0, revenue, 0)) AS BIGINT) AS total_revenue,
    count(qtd_oscar) AS winning_films
FROM directors JOIN films USING (id) LEFT JOIN title_wins ON award_title = original_title
GROUP BY person_id
