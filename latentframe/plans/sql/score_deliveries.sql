WITH $delivered_ratings, $valid_users, $valid_movies
SELECT line_no, user_id, movie_id, rating, list_dot_product(u.v, m.v) AS prediction
FROM delivered_ratings JOIN valid_users AS u USING (user_id) JOIN valid_movies AS m USING (movie_id)
