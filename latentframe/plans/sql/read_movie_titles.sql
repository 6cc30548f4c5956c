WITH $delivered_movies
SELECT movie_id, arg_max(title, line_no) AS title FROM delivered_movies GROUP BY movie_id
