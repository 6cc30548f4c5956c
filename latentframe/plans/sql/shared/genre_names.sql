genre_names AS (
    SELECT TRY_CAST(f[2] AS BIGINT) AS genre_idx, arg_max(f[1], line_no) AS name
    FROM (SELECT line_no, string_split(line, '|') AS f FROM genre_lines)
    WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) >= 0
    GROUP BY 1
)
