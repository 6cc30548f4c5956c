WITH RECURSIVE $examples, $scaled_cells,
runs (run, is_hinge, max_iterations, step, l2) AS (
    VALUES ('logistic', false, 10, 1, 0), ('svm', true, 10, 1, 0.01)
),
training AS (SELECT * FROM scaled_cells),
$descent,
predictions AS (SELECT run AS trial, label, (margin > 0)::INT AS prediction FROM margins),
$rates
SELECT trial AS model, n_examples, accuracy, area_pr, area_roc FROM rates
