rating_fields AS (
    SELECT
        line_no, file_name, text, len(f) AS n_fields,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
            THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+')
            THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+')
            THEN TRY_CAST(f[4] AS BIGINT) END AS rated_at
    FROM (
        SELECT DISTINCT line_no, file_name, rtrim(coalesce(line, ''), chr(9)) AS text,
            string_split(text, chr(9)) AS f
        FROM rating_lines
    )
),
delivered_ratings AS (
    SELECT line_no, user_id, movie_id, rating, rated_at FROM rating_fields
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
