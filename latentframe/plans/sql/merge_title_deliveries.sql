WITH $entries, $delivered_movies,
delivered AS (
    SELECT movie_id, arg_max(title, line_no) AS title FROM delivered_movies GROUP BY movie_id
)
SELECT movie_id, coalesce(delivered.title, entries.title) AS title, entries.title AS old_title, CASE
    WHEN entries.movie_id IS NULL THEN 'inserted'
    WHEN delivered.title IS NOT NULL AND delivered.title IS DISTINCT
    FROM entries.title THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM entries FULL JOIN delivered USING (movie_id)
