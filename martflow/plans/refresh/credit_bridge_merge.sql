WITH accepted AS (
    SELECT n.*
    FROM fetched_credits n LEFT JOIN credits s USING (id)
    WHERE s.id IS NULL OR n.fetched_at > s.fetched_at
),
replaced AS (
    SELECT * FROM credits SEMI JOIN accepted USING (id)
),
new_entries AS (
    SELECT id AS id_filme, e.id AS person_id, 'cast' AS role, NULL AS job
    FROM (SELECT id, unnest("cast") AS e FROM accepted)
    UNION SELECT id, e.id, 'crew', e.job FROM (SELECT id, unnest(crew) AS e FROM accepted)
),
old_entries AS (
    SELECT id AS id_filme, e.id AS person_id, 'cast' AS role, NULL AS job
    FROM (SELECT id, unnest("cast") AS e FROM replaced)
    UNION SELECT id, e.id, 'crew', e.job FROM (SELECT id, unnest(crew) AS e FROM replaced)
)
SELECT *
FROM (
    SELECT *, 'insert' AS action FROM (FROM new_entries EXCEPT FROM old_entries)
    UNION ALL
    SELECT *, 'delete' FROM (FROM old_entries EXCEPT FROM new_entries)
)
WHERE person_id IS NOT NULL
