-- Needs `predictions` (trial, label, prediction).
rates AS (
    SELECT trial, n_examples, accuracy, (recall + specificity) / 2 AS area_roc,
        CASE WHEN specificity IS NOT NULL
            THEN recall * hit_rate + (1 - recall) * (hit_rate + prevalence) / 2 END AS area_pr
    FROM (
        SELECT trial, count(*) AS n_examples, avg((prediction = label)::INT) AS accuracy,
            avg(prediction) FILTER (label = 1) AS recall,
            avg(1 - prediction) FILTER (label = 0) AS specificity,
            avg(label) AS prevalence,
            coalesce(avg(label) FILTER (prediction = 1), avg(label)) AS hit_rate
        FROM predictions
        GROUP BY trial
    )
)
