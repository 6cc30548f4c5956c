WITH RECURSIVE $examples, $scaled_cells,
runs (run, is_hinge, max_iterations, step, l2) AS (VALUES ('logistic', false, 10, 1, 0)),
training AS (SELECT * FROM scaled_cells),
$descent
SELECT feature_idx, weight, iterations FROM weights
