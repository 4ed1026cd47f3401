SELECT
    if(regexp_full_match(_c0, '[0-9]{1,4}'), TRY_CAST(_c0 AS INTEGER), NULL) AS film_year,
    if(regexp_full_match(_c1, '[0-9]{1,4}'), TRY_CAST(_c1 AS INTEGER), NULL) AS ceremony_year,
    if(regexp_full_match(_c2, '[0-9]{1,4}'), TRY_CAST(_c2 AS INTEGER), NULL) AS edition,
    _c3 AS category, _c4 AS nominee, nullif(_c5, 'null') AS nome_filme,
    coalesce(_c6 <> 'False', false) AS won,
    coalesce(_c6 <> 'True' AND _c6 <> 'False', true) AS odd_flag
FROM award_nominations
WHERE _c6 IS DISTINCT FROM 'winner'
