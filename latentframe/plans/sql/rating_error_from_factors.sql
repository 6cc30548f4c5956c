WITH $usable_ratings, $valid_users, $valid_movies
SELECT count(*) AS n_usable, count(miss) AS n_scored, avg(miss ** 2) AS mse, sqrt(mse) AS rmse
FROM (
    SELECT list_dot_product(u.v, m.v) - rating AS miss
    FROM usable_ratings
    LEFT JOIN valid_users AS u USING (user_id)
    LEFT JOIN valid_movies AS m USING (movie_id)
)
