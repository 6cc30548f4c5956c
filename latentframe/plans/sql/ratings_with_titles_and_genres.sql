WITH $entries, $genre_names,
described AS (
    SELECT movie_id, title, coalesce(
        (SELECT string_agg(name, ' ' ORDER BY genre_idx)
        FROM genre_names WHERE flags[genre_idx + 1] = 1),
        ''
    ) AS genres
    FROM entries
)
SELECT line_no, user_id, movie_id, rating, title, genres
FROM ratings LEFT JOIN described USING (movie_id)
