SELECT season, row_number() OVER (ORDER BY season) - 1 AS category_index, count(*) AS n_lines
FROM (SELECT string_split(rtrim(line, ','), ',')[3] AS season FROM rental_lines)
WHERE season IS NOT NULL
GROUP BY season
