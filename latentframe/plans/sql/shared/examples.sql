page_fields AS (
    SELECT line_no, string_split(replace(rtrim(line, chr(9)), '"', ''), chr(9)) AS f FROM page_lines
),
page_status AS (
    SELECT line_no, f, CASE
        WHEN f IS NULL OR len(f) <> 27 THEN 'bad_width'
        WHEN len([
            x FOR x IN f[5:26] IF x = '?' OR (
                regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(x AS DOUBLE))
            )
        ]) <> 22 THEN 'bad_feature'
        WHEN f[27] NOT IN ('0', '1') THEN 'bad_label'
        ELSE 'ok'
    END AS status
    FROM page_fields
),
examples AS MATERIALIZED (
    SELECT line_no, f[4] AS category, TRY_CAST(f[27] AS INT) AS label,
        [coalesce(TRY_CAST(x AS DOUBLE), 0) FOR x IN f[5:26]] AS features
    FROM page_status
    WHERE status = 'ok'
),
cells AS (
    SELECT line_no, label, unnest(range(22))::INT AS feature_idx, unnest(features) AS x
    FROM examples
)
