WITH streamings AS (
    SELECT
        id,
        list(
            json_merge_patch(
                '{}', to_json(struct_pack(id_streaming, nome_streaming, valor_streaming))
            )
            ORDER BY id_streaming
        ) AS offered
    FROM offers LEFT JOIN providers USING (id_streaming)
    GROUP BY id
)
SELECT
    id AS id_filme,
    CAST(json_merge_patch('{}', json_object(
        'id_filme', id, 'nome_filme', original_title, 'nota', vote_average,
        'generos', list_sort(genre_names), 'streamings', coalesce(offered, [])
    )) AS VARCHAR) AS document,
    CAST(len(genre_names) AS INTEGER) AS n_generos,
    CAST(coalesce(len(offered), 0) AS INTEGER) AS n_streamings
FROM films LEFT JOIN streamings USING (id)
