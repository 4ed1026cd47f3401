SELECT _c0 AS id, _c1 AS title, _c2 AS streaming FROM film_list WHERE _c0 = '406563'
