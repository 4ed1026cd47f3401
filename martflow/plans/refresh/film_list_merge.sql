SELECT
    coalesce(n.id, s.id) AS id, coalesce(n.streaming, s.streaming) AS streaming,
    if(n.id IS NULL, s.title, n.title) AS title,
    CASE
        WHEN s.id IS NULL THEN 'insert'
        WHEN n.id IS NULL THEN 'absent'
        WHEN s.title IS DISTINCT FROM n.title THEN 'update'
        ELSE 'keep'
    END AS action
FROM (SELECT id, streaming, min(title) AS title FROM listings GROUP BY ALL) s
FULL JOIN (SELECT id, streaming, min(title) AS title FROM harvested_list GROUP BY ALL) n
    ON n.id = s.id AND n.streaming = s.streaming
