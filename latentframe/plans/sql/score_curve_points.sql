WITH $examples
SELECT features[1] AS threshold,
    (sum(sum(label)) OVER downwards)::BIGINT AS tp,
    (sum(sum(1 - label)) OVER downwards)::BIGINT AS fp,
    tp / nullif(sum(sum(label)) OVER (), 0) AS recall,
    fp / nullif(sum(sum(1 - label)) OVER (), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision
FROM examples
GROUP BY features[1]
WINDOW downwards AS (ORDER BY features[1] DESC)
