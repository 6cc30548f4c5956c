WITH $examples,
outcomes AS (
    SELECT category, count(*) AS n,
        count(*) FILTER (features[1] > 0.5 AND label = 1) AS tp,
        count(*) FILTER (features[1] > 0.5 AND label = 0) AS fp,
        count(*) FILTER (features[1] <= 0.5 AND label = 1) AS fn,
        count(*) FILTER (features[1] <= 0.5 AND label = 0) AS tn,
        ((tp + tn) * 10000000 // n + 5) // 10 AS millionths
    FROM examples
    GROUP BY category
)
SELECT category, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
    printf('%d.%04d%%', millionths // 10000, millionths % 10000) AS accuracy_text
FROM outcomes
