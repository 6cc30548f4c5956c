centres AS (
    SELECT (row_number() OVER (ORDER BY movie_id) - 1)::INT AS cluster, v AS centre
    FROM valid_movies
    QUALIFY cluster < 5
)
