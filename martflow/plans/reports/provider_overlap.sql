WITH catalogues AS (
    SELECT id_streaming, list(id) AS ids FROM offers GROUP BY id_streaming
)
SELECT
    a.id_streaming AS provider_a, b.id_streaming AS provider_b, len(a.ids) AS films_a,
    len(b.ids) AS films_b, films_a + films_b - len(list_distinct(a.ids || b.ids)) AS shared,
    shared / (films_a + films_b - shared) AS jaccard
FROM catalogues a JOIN catalogues b ON a.id_streaming < b.id_streaming
