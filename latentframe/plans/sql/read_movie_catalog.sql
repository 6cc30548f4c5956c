WITH $delivered_movies, $genre_names
SELECT line_no, movie_id, title, len(flags)::INT AS n_flags, coalesce(
    (SELECT list(name ORDER BY genre_idx) FROM genre_names WHERE flags[genre_idx + 1] = '1'), []
) AS genres
FROM delivered_movies
