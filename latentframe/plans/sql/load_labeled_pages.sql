WITH $examples
SELECT line_no, status, category, label, features,
    [greatest(x, 0) FOR x IN features] AS clipped_features
FROM page_status LEFT JOIN examples USING (line_no)
