SELECT
    landing_id, provider, page, http_status,
    CASE
        WHEN body IS NULL THEN 'no_answer'
        WHEN doc IS NULL THEN 'corrupt'
        WHEN json_type(doc, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'error'
        WHEN json_array_length(doc, '$.results') = 0 THEN 'empty'
        ELSE 'good'
    END AS verdict,
    if(verdict IN ('good', 'empty'), CAST(json_array_length(doc, '$.results') AS INTEGER), NULL)
        AS n_results,
    if(verdict = 'error', doc ->> 'status_message', NULL) AS status_message
FROM responses
WHERE kind = 'list'
