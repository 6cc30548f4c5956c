WITH RECURSIVE $examples, $scaled_cells,
sides AS (
    SELECT line_no,
        if(('0x' || left(md5('123:' || line_no), 8))::BIGINT / 2 ** 32 < 0.6, 'train', 'test')
            AS split
    FROM examples
),
runs (run, is_hinge, max_iterations, step, l2) AS (
    SELECT v::DOUBLE, false, 10, 1, v FROM unnest([0, 0.001, 0.0025, 0.005, 0.01]) AS grid (v)
),
training AS (SELECT * FROM scaled_cells JOIN sides USING (line_no) WHERE split = 'train'),
$descent,
predictions AS (
    SELECT {'l2': run, 'split': split} AS trial, label, (margin > 0)::INT AS prediction
    FROM margins JOIN sides USING (line_no)
),
$rates
SELECT trial.l2, trial.split, n_examples, accuracy, area_pr, area_roc FROM rates
