WITH RECURSIVE $examples, $scaled_cells,
runs (run, is_hinge, max_iterations, step, l2) AS (
    SELECT {'sweep': 'iterations', 'setting': n::DOUBLE}, false, n, 1::DOUBLE, 0::DOUBLE
    FROM unnest([1, 5, 10, 50]) AS grid (n)
    UNION ALL
    SELECT {'sweep': sweep, 'setting': v::DOUBLE}, false, 10,
        if(sweep = 'step', v, 1), if(sweep = 'l2', v, 0)
    FROM unnest(['step', 'l2']) AS sweeps (sweep), unnest([0.001, 0.01, 0.1, 1, 10]) AS grid (v)
),
training AS (SELECT * FROM scaled_cells),
$descent,
predictions AS (SELECT run AS trial, label, (margin > 0)::INT AS prediction FROM margins),
$rates
SELECT trial.sweep, trial.setting, accuracy, area_pr, area_roc FROM rates
