WITH $usable_ratings, $valid_users, $valid_movies
SELECT rated_on, count(*) AS n_ratings, count(miss) AS n_scored, sqrt(avg(miss ** 2)) AS rmse
FROM (
    SELECT DATE '1970-01-01' + (rated_at // 86400)::INT AS rated_on,
        list_dot_product(u.v, m.v) - rating AS miss
    FROM usable_ratings
    LEFT JOIN valid_users AS u USING (user_id)
    LEFT JOIN valid_movies AS m USING (movie_id)
    WHERE rated_at BETWEEN 0 AND epoch(TIMESTAMP '9999-12-31 23:59:59')
)
GROUP BY rated_on
