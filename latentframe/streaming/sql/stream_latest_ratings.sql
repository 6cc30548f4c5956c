WITH $delivered_ratings
SELECT user_id, movie_id, rating, rated_at, line_no
FROM delivered_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, line_no DESC
) = 1
