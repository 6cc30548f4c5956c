SELECT line_no, user_id, movie_id, rating,
    CASE WHEN user_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) END AS nth,
    CASE WHEN nth <= 10 THEN 'test' ELSE 'train' END AS split_a,
    CASE WHEN nth BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS split_b
FROM ratings
