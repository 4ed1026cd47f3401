SELECT
    kind, entry.key AS field,
    CASE coalesce(json_type(entry.value), 'NULL')
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT kind, fetched_at, unnest(map_entries(CAST(doc AS MAP(VARCHAR, JSON)))) AS entry
    FROM responses
)
GROUP BY ALL
