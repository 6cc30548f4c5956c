WITH $usable_ratings,
pairs AS (SELECT DISTINCT user_id, movie_id FROM usable_ratings),
raters AS (SELECT user_id, count(*) AS n_rated FROM pairs GROUP BY user_id),
rated AS (SELECT DISTINCT movie_id FROM pairs)
SELECT
    (SELECT count(*) FROM ratings) AS n_rows,
    (SELECT count(*) FROM usable_ratings) AS n_usable,
    (SELECT count(*) FROM raters) AS n_users,
    (SELECT count(*) FROM rated) AS n_movies,
    (SELECT count(*) FROM pairs) AS n_pairs,
    (SELECT count(*) FROM raters WHERE n_rated < 20) AS users_under_20,
    (SELECT count(*) FROM raters ANTI JOIN user_profiles USING (user_id)) AS users_without_profile,
    (SELECT count(*) FROM rated ANTI JOIN movies USING (movie_id)) AS movies_without_entry
