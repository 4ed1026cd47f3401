WITH listed AS (
    SELECT id, title AS listed_title, count(*) AS listings
    FROM listings
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT
    l.id, l.listed_title, l.listings, f.title, f.original_title,
    EXISTS (
        SELECT 1
        FROM film_details d
        WHERE d.id = l.id AND (d.title = l.listed_title OR d.original_title = l.listed_title)
    ) AS in_other_copy
FROM listed l
JOIN films f ON f.id = l.id
WHERE l.listed_title IS DISTINCT FROM f.title AND l.listed_title IS DISTINCT FROM f.original_title
