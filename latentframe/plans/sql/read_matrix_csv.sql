WITH matrix_rows AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_idx,
        string_split(rtrim(line, ','), ',') AS f
    FROM basis_lines
    WHERE rtrim(line, ',') <> ''
)
SELECT row_idx, col_idx, CASE
    WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE)
END AS value
FROM (SELECT row_idx, unnest(range(len(f)))::INT AS col_idx, unnest(f) AS text FROM matrix_rows)
