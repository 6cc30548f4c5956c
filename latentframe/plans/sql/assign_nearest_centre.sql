WITH $valid_users, $valid_movies, $first_movie_centres
SELECT user_id, cluster, list_distance(v, centre) ** 2 AS distance
FROM valid_users, centres
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, cluster) = 1
