SELECT
    kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status NOT IN (200, 404, 429)) AS other_errors,
    count(*) FILTER (http_status IS DISTINCT FROM 200) / count(*) AS failure_rate
FROM responses
GROUP BY kind, hour_start
