SELECT side, coalesce(len(features), -1)::INT AS width, count(*) AS n_rows,
    count(*) FILTER (len([x FOR x IN features IF isfinite(x)]) < len(features)) AS n_broken,
    count(*) FILTER (len(features) > 0 AND len([x FOR x IN features IF x = 0]) = len(features))
        AS n_zero
FROM (
    SELECT 'user' AS side, features FROM user_vectors
    UNION ALL
    SELECT 'movie', features FROM movie_vectors
)
GROUP BY 1, 2
