WITH fields AS (
    SELECT f[-1] AS label, f[5:-2] AS texts
    FROM (SELECT string_split(replace(rtrim(line, chr(9)), '"', ''), chr(9)) AS f FROM page_lines)
    WHERE len(f) >= 6
),
cells AS (
    SELECT len(texts)::INT AS n_features, label, generate_subscripts(texts, 1) AS position,
        coalesce(TRY_CAST(unnest(texts) AS DOUBLE), 0) AS value
    FROM fields
    WHERE label IN ('0', '1') AND len(texts) = len([
        x FOR x IN texts IF x = '?' OR (
            regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(x AS DOUBLE))
        )
    ])
),
by_feature AS (
    SELECT n_features, position, count(*) AS n_examples,
        count(*) FILTER (label = '1') AS n_positive, avg(value) AS mean
    FROM cells
    GROUP BY n_features, position
)
SELECT n_features, n_examples, n_positive, list(mean ORDER BY position) AS means,
    row_number() OVER (ORDER BY n_examples DESC, n_features DESC) = 1 AS is_chosen
FROM by_feature
GROUP BY n_features, n_examples, n_positive
