-- Needs `scored` (trial, label, score).
curve_points AS (
    SELECT trial, score,
        sum(sum(label)) OVER downwards / nullif(sum(sum(label)) OVER whole, 0) AS recall,
        sum(sum(1 - label)) OVER downwards / nullif(sum(sum(1 - label)) OVER whole, 0) AS fallout,
        sum(sum(label)) OVER downwards / sum(count(*)) OVER downwards AS hit_rate
    FROM scored
    GROUP BY trial, score
    WINDOW whole AS (PARTITION BY trial), downwards AS (PARTITION BY trial ORDER BY score DESC)
),
trapezoids AS (
    SELECT trial,
        (fallout - lag(fallout, 1, 0) OVER w) * (recall + lag(recall, 1, 0) OVER w) / 2 AS roc,
        (recall - lag(recall, 1, 0) OVER w) * (hit_rate + lag(hit_rate, 1, hit_rate) OVER w) / 2
            AS pr
    FROM curve_points
    WINDOW w AS (PARTITION BY trial ORDER BY score DESC)
),
curve_areas AS (
    SELECT trial, count(*) AS n_scores, sum(roc) AS area_roc,
        CASE WHEN sum(roc) IS NOT NULL THEN sum(pr) END AS area_pr
    FROM trapezoids
    GROUP BY trial
)
