SELECT line_no, fold,
    row_number() OVER (
        PARTITION BY fold ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, line_no
    ) AS sort_position,
    user_id, movie_id, rating, rated_at
FROM (
    SELECT *, (5 * (row_number() OVER (ORDER BY line_no) - 1) // count(*) OVER () + 1)::INT AS fold
    FROM ratings
)
