WITH $rentals,
categories AS (
    SELECT line_no, unnest(range(8)) AS field, unnest(f[3:10])::BIGINT AS value FROM rentals
),
levels AS (SELECT DISTINCT field, value AS level FROM categories),
indicators AS (
    SELECT line_no, list((value = level)::DOUBLE ORDER BY field, level) AS flags
    FROM categories JOIN levels USING (field)
    GROUP BY line_no
)
SELECT line_no, f[17]::DOUBLE AS label, flags || f[11:14]::DOUBLE[] AS features
FROM rentals JOIN indicators USING (line_no)
