WITH $examples,
totals AS (
    SELECT feature_idx, sum(label) + 1 AS n1, sum(1 - label) + 1 AS n0,
        sum(greatest(x, 0) * label) + 1 AS s1, sum(greatest(x, 0) * (1 - label)) + 1 AS s0
    FROM cells
    GROUP BY feature_idx
),
model AS (
    SELECT feature_idx, ln(n1 / n0) AS bias,
        ln(s1 / sum(s1) OVER ()) - ln(s0 / sum(s0) OVER ()) AS weight
    FROM totals
)
SELECT line_no, label, bias + sum(greatest(x, 0) * weight) AS log_odds,
    (log_odds > 0)::INT AS prediction
FROM cells JOIN model USING (feature_idx)
GROUP BY line_no, label, bias
