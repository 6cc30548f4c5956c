WITH $valid_movies, $first_movie_centres,
members AS (
    SELECT movie_id, cluster, list_distance(v, centre) ** 2 AS distance
    FROM valid_movies, centres
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY distance, cluster) = 1
)
SELECT cluster, count(*) AS n_members, sum(distance) AS cost,
    list(movie_id ORDER BY round(distance, 9), movie_id)[:20] AS nearest_ids
FROM members
GROUP BY cluster
