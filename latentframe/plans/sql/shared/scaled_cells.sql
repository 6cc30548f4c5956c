scaled_cells AS MATERIALIZED (
    SELECT line_no, label, feature_idx, CASE
        WHEN min(x) OVER feature = max(x) OVER feature THEN 0
        ELSE (x - avg(x) OVER feature) / stddev_samp(x) OVER feature
    END AS x
    FROM cells
    WINDOW feature AS (PARTITION BY feature_idx)
)
