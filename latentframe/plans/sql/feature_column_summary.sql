WITH $examples
SELECT feature_idx, count(*) AS n_examples, avg(x) AS mean, coalesce(var_samp(x), 0) AS variance
FROM cells
GROUP BY feature_idx
