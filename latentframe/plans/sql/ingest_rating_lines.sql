WITH $delivered_ratings
SELECT line_no, file_name, CASE
    WHEN text = '' THEN 'empty'
    WHEN n_fields < 3 THEN 'short'
    WHEN raw.user_id IS NULL OR raw.movie_id IS NULL THEN 'bad_id'
    WHEN good.rating IS NULL THEN 'bad_rating'
    ELSE 'ok'
END AS status, good.user_id, good.movie_id, good.rating, good.rated_at
FROM rating_fields AS raw LEFT JOIN delivered_ratings AS good USING (line_no)
