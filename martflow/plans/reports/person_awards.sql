WITH credited AS (
    SELECT id, unnest("cast").id AS person_id, unnest("cast").name AS name FROM credits
    UNION
    SELECT id, unnest(crew).id, unnest(crew).name FROM credits
),
received AS (
    SELECT _c4, _c6, min(person_id) AS person_id
    FROM (SELECT row_number() OVER () AS nomination, * FROM award_nominations)
    JOIN films ON original_title = _c5
    JOIN credited ON credited.id = films.id AND name = _c4
    WHERE _c6 IS DISTINCT FROM 'winner' AND _c5 <> 'null'
    GROUP BY nomination, _c4, _c6
    HAVING count(DISTINCT person_id) = 1
)
SELECT
    person_id, min(_c4) AS person_name, count(*) AS nominations,
    count(*) FILTER (_c6 <> 'False') AS wins
FROM received
GROUP BY person_id
