WITH settled AS (
    SELECT *
    FROM provider_prices
    WHERE id_streaming IS NOT NULL AND valid_from IS NOT NULL AND valor_streaming > 0
    QUALIFY row_number() OVER (PARTITION BY id_streaming, valid_from ORDER BY entry_id DESC) = 1
),
changes AS (
    SELECT *
    FROM settled
    WINDOW in_order AS (PARTITION BY id_streaming ORDER BY valid_from)
    QUALIFY nome_streaming IS DISTINCT FROM lag(nome_streaming) OVER in_order
        OR valor_streaming IS DISTINCT FROM lag(valor_streaming) OVER in_order
),
versions AS (
    SELECT
        id_streaming, CAST(row_number() OVER in_order AS INTEGER) AS version, valid_from,
        lead(valid_from) OVER in_order AS valid_to, nome_streaming, valor_streaming
    FROM changes
    WINDOW in_order AS (PARTITION BY id_streaming ORDER BY valid_from)
)
SELECT versions.*, count(id) AS offers
FROM versions
LEFT JOIN (SELECT DISTINCT harvest_date, provider, id FROM page_results)
    ON provider = id_streaming
    AND harvest_date >= valid_from
    AND (valid_to IS NULL OR harvest_date < valid_to)
GROUP BY ALL
