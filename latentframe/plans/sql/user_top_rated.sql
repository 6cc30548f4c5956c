WITH $usable_ratings, $entries
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, line_no))::INT AS rank,
    movie_id, rating, line_no, title
FROM usable_ratings LEFT JOIN entries USING (movie_id)
QUALIFY rank <= 10
