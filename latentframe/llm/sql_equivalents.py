"""DuckDB reference queries equivalent to the deduplication jobs with default parameters.

They compare all pairs or enumerate all windows, so they are only suitable for small tables.
`entry` is a surrogate row key, since input ids may be null or duplicated.
"""

from latentframe.llm.expressions import WORD_PATTERN
from latentframe.llm.repeats import MAX_DOC_ID


def _build_components_sql(id_column: str) -> str:
    """Build CTEs that label each entry with the minimum id in its connected component.

    Requires an `entries` CTE and a `links` CTE with edges in both directions.
    """
    return f"""
reached (entry, other) AS (
    SELECT entry, entry FROM entries
    UNION
    SELECT reached.entry, links.other FROM reached JOIN links ON links.entry = reached.other
),
components AS (
    SELECT reached.entry, min({id_column}) AS component_id
    FROM reached JOIN entries ON entries.entry = reached.other
    GROUP BY reached.entry
)"""


def _build_covered_tokens_sql(tokens_expr: str, window_size: int) -> str:
    """Build CTEs that flag each token covered by a window that also occurs in an earlier document."""
    return f"""
entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, {tokens_expr} AS tokens FROM documents
),
tokens AS (
    SELECT entry, coalesce(doc_id, {MAX_DOC_ID}) AS turn,
        generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM entries
),
windows AS (
    SELECT *, count(*) OVER ahead = {window_size} AS is_whole,
        string_agg(token, ' ') OVER ahead AS content
    FROM tokens
    WINDOW ahead AS (
        PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
    )
),
judged AS (
    SELECT entry, place, token,
        is_whole AND turn > min(turn) OVER (PARTITION BY content) AS repeats
    FROM windows
),
covered AS (
    SELECT entry, place, token, bool_or(repeats) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY entry ORDER BY place ROWS {window_size - 1} PRECEDING)
)"""


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    FROM entries
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN vector])
        AND list_bool_or([value <> 0 FOR value IN vector])
),
links AS MATERIALIZED (
    SELECT a.entry, b.entry AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.entry <> b.entry AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_build_components_sql("vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.entry = entries.entry) AS n_links,
    component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM entries JOIN components USING (entry)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM lowered),
entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, list_distinct([
        array_to_string(words[place + 1 : place + 4], ' ')
        FOR place IN range(greatest(len(words) - 3, sign(len(words))))
    ]) AS shingles
    FROM split
),
members AS (SELECT entry, len(shingles) AS size, unnest(shingles) AS shingle FROM entries),
links AS MATERIALIZED (
    SELECT a.entry, b.entry AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.entry, b.entry, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_build_components_sql("doc_id")}
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM entries JOIN components USING (entry)
"""

REPEATED_BYTES_SQL = f"""
WITH {_build_covered_tokens_sql("regexp_extract_all(hex(encode(text)), '..')", 50)},
runs AS (
    SELECT *, is_removed > lag(is_removed, 1, false) OVER in_order AS starts_span
    FROM covered
    WINDOW in_order AS (PARTITION BY entry ORDER BY place)
)
SELECT doc_id, count(token) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(token, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM entries LEFT JOIN runs USING (entry)
GROUP BY entry, doc_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_build_covered_tokens_sql(f"regexp_extract_all(text, '{WORD_PATTERN}')", 13)}
SELECT doc_id, count(token) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(token, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM entries LEFT JOIN covered USING (entry)
GROUP BY entry, doc_id
"""
