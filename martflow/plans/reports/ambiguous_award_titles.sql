SELECT
    original_title AS nome_filme, qtd_oscar AS wins, count(DISTINCT id) AS films,
    min(id) AS first_id, max(id) AS last_id, qtd_oscar * (count(DISTINCT id) - 1) AS excess_awards
FROM film_details JOIN title_wins ON award_title = original_title
WHERE imdb_id IS NOT NULL
GROUP BY original_title, qtd_oscar
HAVING count(DISTINCT id) > 1
