WITH $rentals,
hours AS (
    SELECT file_name, f[2]::DATE AS dteday, f[3]::BIGINT AS season, f[4]::BIGINT AS yr,
        f[6]::BIGINT AS hr, f[9]::BIGINT AS workingday, f[17]::BIGINT AS cnt
    FROM rentals
    QUALIFY row_number() OVER (PARTITION BY file_name, dteday, hr ORDER BY line_no DESC) = 1
),
days AS (
    SELECT file_name, dteday, count(*) AS n_hours, TRY_CAST(sum(cnt) AS BIGINT) AS cnt,
        sum(usual) AS expected
    FROM (
        SELECT *, avg(cnt) OVER (PARTITION BY file_name, yr, season, workingday, hr) AS usual
        FROM hours
    )
    GROUP BY file_name, dteday
)
SELECT * EXCLUDE (deviation),
    CASE WHEN deviation >= 0.000001 THEN (cnt - expected) / deviation END AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_unusual
FROM (SELECT *, stddev_samp(cnt - expected) OVER (PARTITION BY file_name) AS deviation FROM days)
