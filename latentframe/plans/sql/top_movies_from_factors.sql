WITH $valid_users, $valid_movies, $entries,
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.v, m.v) AS score
    FROM valid_users AS u, valid_movies AS m
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS rank,
    movie_id, title, score
FROM scores LEFT JOIN entries USING (movie_id)
QUALIFY rank <= 10
