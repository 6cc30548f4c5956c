valid_users AS (
    SELECT user_id, features::DOUBLE[] AS v FROM user_vectors
    WHERE len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50
)
