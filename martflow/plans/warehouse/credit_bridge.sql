SELECT
    id AS id_filme, 'cast' AS role, CAST(place AS INTEGER) AS position, entry.id AS person_id,
    entry.name AS person_name, entry."character" AS character_name, entry."order" AS billing_order,
    NULL AS department, NULL AS job
FROM (SELECT id, unnest("cast") AS entry, generate_subscripts("cast", 1) AS place FROM credits)
WHERE entry IS NOT NULL
UNION ALL
SELECT
    id, 'crew', CAST(place AS INTEGER), entry.id, entry.name, NULL, NULL, entry.department,
    entry.job
FROM (SELECT id, unnest(crew) AS entry, generate_subscripts(crew, 1) AS place FROM credits)
WHERE entry IS NOT NULL
