WITH RECURSIVE $examples, $scaled_cells,
runs (run, is_hinge, max_iterations, step, l2) AS (VALUES ('svm', true, 10, 1, 0.01)),
training AS (SELECT * FROM scaled_cells),
$descent
SELECT feature_idx, weight, iterations FROM weights
