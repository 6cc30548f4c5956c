WITH $examples, $scaled_cells
SELECT line_no, label, list(x ORDER BY feature_idx) AS features
FROM scaled_cells GROUP BY line_no, label
