SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY line_no))::INT AS nth,
    line_no, movie_id, rating
FROM ratings
WHERE user_id IS NOT NULL
QUALIFY nth <= 10
