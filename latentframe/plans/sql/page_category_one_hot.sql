WITH $examples
SELECT line_no, category, category_index,
    [(i = category_index)::DOUBLE FOR i IN range(width)] AS one_hot
FROM (
    SELECT *, (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_index,
        count(DISTINCT category) OVER () AS width
    FROM examples
)
