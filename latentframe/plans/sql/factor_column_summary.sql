WITH $valid_users, $valid_movies,
vectors AS (SELECT 'user' AS side, v FROM valid_users UNION ALL SELECT 'movie', v FROM valid_movies)
SELECT side, feature_idx, count(*) AS n_vectors, avg(x) AS mean,
    coalesce(var_samp(x), 0) AS variance
FROM (SELECT side, unnest(range(50))::INT AS feature_idx, unnest(v) AS x FROM vectors)
GROUP BY side, feature_idx
