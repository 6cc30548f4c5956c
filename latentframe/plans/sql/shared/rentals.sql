rentals AS MATERIALIZED (
    SELECT * FROM (SELECT line_no, file_name, string_split(rtrim(line, ','), ',') AS f
    FROM rental_lines)
    WHERE len(f) = 17
        AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(f[2] AS DATE) >= DATE '0001-01-01'
        AND len([
            x FOR x IN f[1:1] || f[3:10] || f[15:17]
            IF regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
        ]) = 12
        AND len([
            x FOR x IN f[11:14]
            IF regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(x AS DOUBLE))
        ]) = 4
)
