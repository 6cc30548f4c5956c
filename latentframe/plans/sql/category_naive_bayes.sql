WITH $examples,
counted AS (
    SELECT label, count(DISTINCT category) OVER () AS k,
        sum(label) OVER () AS n1, sum(1 - label) OVER () AS n0,
        sum(label) OVER (PARTITION BY category) AS m1,
            sum(1 - label) OVER (PARTITION BY category) AS m0
    FROM examples
),
predictions AS (
    SELECT k AS trial, label,
        ((n1 + 1) * (m1 + 1) * (n0 + k) > (n0 + 1) * (m0 + 1) * (n1 + k))::INT AS prediction
    FROM counted
),
$rates
SELECT n_examples, trial AS n_categories, accuracy, area_pr, area_roc FROM rates
