-- Needs `runs` (run, is_hinge, max_iterations, step, l2)
-- and `training`, a subset of `scaled_cells`.
descent (run, t, feature_idx, weight, has_stopped) AS (
    SELECT DISTINCT run, 0, feature_idx, 0::DOUBLE, false FROM runs, training
    UNION ALL
    (
        WITH moving AS (SELECT * FROM descent JOIN runs USING (run) WHERE NOT has_stopped),
        terms AS (
            SELECT *, sum(weight * x) OVER (PARTITION BY run, line_no) AS margin, 2 * label - 1 AS z
            FROM moving JOIN training USING (feature_idx)
        ),
        moved AS (
            SELECT run, t + 1 AS next_t, feature_idx, weight, max_iterations,
                weight * (1 - step / sqrt(t + 1) * l2) - step / sqrt(t + 1) * avg(x * CASE
                    WHEN is_hinge THEN -z * (z * margin < 1)::INT
                    ELSE 1 / (1 + exp(least(-margin, 700))) - label
                END) AS next_weight
            FROM terms
            GROUP BY run, t, feature_idx, weight, max_iterations, step, l2
        )
        SELECT run, next_t, feature_idx, next_weight, next_t = max_iterations OR (
            next_t >= 2
            AND sqrt(sum((next_weight - weight) ** 2) OVER model)
                < 0.001 * greatest(sqrt(sum(next_weight ** 2) OVER model), 1)
        )
        FROM moved
        WINDOW model AS (PARTITION BY run)
    )
),
weights AS (SELECT run, feature_idx, weight, t AS iterations FROM descent WHERE has_stopped),
margins AS (
    SELECT run, line_no, label, sum(weight * x) AS margin
    FROM weights JOIN scaled_cells USING (feature_idx)
    GROUP BY ALL
)
