WITH $examples,
scored AS (SELECT feature_idx AS trial, label, x AS score FROM cells),
$curve_areas
SELECT trial AS feature_idx, n_scores, area_roc, area_pr FROM curve_areas
