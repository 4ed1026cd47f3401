WITH RECURSIVE bundles (members, price) AS (
    SELECT [id_streaming], CAST(valor_streaming AS DECIMAL(18, 2)) FROM providers
    UNION ALL
    SELECT list_append(members, id_streaming), price + CAST(valor_streaming AS DECIMAL(18, 2))
    FROM bundles JOIN providers ON id_streaming > members[-1]
    WHERE len(members) < 4
),
counted AS (
    SELECT members, price, count(DISTINCT id) AS films
    FROM (SELECT *, unnest(members) AS id_streaming FROM bundles)
    LEFT JOIN offers USING (id_streaming)
    GROUP BY ALL
)
SELECT
    array_to_string(members, '+') AS bundle, CAST(len(members) AS INTEGER) AS n_providers, price,
    films,
    NOT EXISTS (
        FROM counted other
        WHERE other.price < c.price AND other.films >= c.films
            OR other.price <= c.price AND other.films > c.films
    ) AS best_buy
FROM counted c
