SELECT
    estudio, count(*) AS films, count(ratio) AS financed,
    CAST(sum(budget) FILTER (ratio > 0) AS BIGINT) AS total_budget,
    CAST(sum(revenue) FILTER (ratio > 0) AS BIGINT) AS total_revenue,
    total_revenue / total_budget AS overall_return, median(ratio) AS median_return,
    first(id ORDER BY revenue DESC, id) FILTER (ratio > 0) AS top_film_id
FROM (SELECT *, if(budget > 0 AND revenue > 0, revenue / budget, NULL) AS ratio FROM films)
GROUP BY estudio
