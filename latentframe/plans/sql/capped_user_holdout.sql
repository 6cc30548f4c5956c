SELECT line_no, user_id, CASE
    WHEN is_candidate AND (cap = 0 OR sum(is_candidate::INT) OVER (ORDER BY line_no) <= cap)
        THEN 'test'
    ELSE 'train'
END AS split
FROM (
    SELECT *, count(*) OVER () // 10 AS cap,
        user_id IS NOT NULL
            AND row_number() OVER (PARTITION BY user_id ORDER BY line_no) <= 10 AS is_candidate
    FROM ratings
)
