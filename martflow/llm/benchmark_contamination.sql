WITH worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), stretches AS MATERIALIZED (
    SELECT is_item, id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {'place': i, 'stretch': array_to_string(words[i:i + width - 1], ' ')}
    ), recursive := true)
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hit_words AS (
    SELECT found.id, item.id AS item_id, unnest(range(found.place, found.place + found.width)) AS word
    FROM stretches found JOIN stretches item USING (stretch)
    WHERE item.is_item AND NOT found.is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hit_words USING (id)
WHERE NOT is_item
GROUP BY id, n_words
