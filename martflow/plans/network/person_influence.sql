WITH RECURSIVE links AS MATERIALIZED (
    SELECT
        a.person AS giver, b.person AS taker,
        count(*) / sum(count(*)) OVER (PARTITION BY a.person) AS share,
        count(DISTINCT a.person) OVER () AS people
    FROM cast_members a JOIN cast_members b ON b.film = a.film AND b.person <> a.person
    GROUP BY a.person, b.person
),
scores (iteration, person_id, costars, score) AS (
    SELECT 0, giver, count(*), 1 / people FROM links GROUP BY giver, people
    UNION ALL
    SELECT iteration + 1, taker, count(*), 0.15::DOUBLE / people + 0.85 * sum(score * share)
    FROM scores JOIN links ON giver = person_id
    WHERE iteration < 20
    GROUP BY iteration, taker, people
)
SELECT person_id, costars, score FROM scores WHERE iteration = 20
