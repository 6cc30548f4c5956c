WITH $examples
SELECT label, feature_idx, count(*) AS n_examples,
    (count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY feature_idx) AS prior,
    (sum(greatest(x, 0)) + 1) / sum(sum(greatest(x, 0)) + 1) OVER (PARTITION BY label) AS likelihood
FROM cells
GROUP BY label, feature_idx
