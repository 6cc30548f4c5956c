movie_fields AS (
    SELECT line_no, string_split(rtrim(text, '|'), '|') AS f
    FROM (
        -- Each match is one well-formed UTF-8 sequence or, failing that, one stray byte.
        SELECT line_no, array_to_string([
            CASE WHEN length(code) = 2 AND code >= '80' THEN chr(65533) ELSE decode(unhex(code)) END
            FOR code IN regexp_extract_all(
                hex(line),
                '(?:C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9A-CEF][89AB].'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].)[89AB].|..'
            )
        ], '') AS text
        FROM movie_lines
    )
),
delivered_movies AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title, f[6:] AS flags
    FROM movie_fields
    WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND movie_id IS NOT NULL
)
