valid_movies AS (
    SELECT movie_id, features::DOUBLE[] AS v FROM movie_vectors
    WHERE len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50
)
