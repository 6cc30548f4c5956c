entries AS (
    SELECT movie_id, title, flags FROM movies
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
