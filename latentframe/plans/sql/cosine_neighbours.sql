WITH $valid_movies,
measured AS (SELECT *, nullif(sqrt(list_dot_product(v, v)), 0) AS norm FROM valid_movies),
scores AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id,
        list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM measured AS a, measured AS b
)
SELECT movie_id,
    (row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC NULLS LAST, neighbour_id
    ))::INT AS rank,
    neighbour_id, similarity
FROM scores
QUALIFY rank <= 10
