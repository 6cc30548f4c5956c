WITH $usable_ratings, $delivered_ratings
SELECT user_id, movie_id, rating, rated_at, source
FROM (
    SELECT *, 'log' AS source FROM usable_ratings
    UNION ALL BY NAME
    SELECT *, 'delivery' AS source FROM delivered_ratings
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, source, line_no DESC
) = 1
