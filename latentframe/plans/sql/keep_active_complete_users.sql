WITH $usable_ratings
SELECT line_no, user_id, movie_id, rating, rated_at
FROM usable_ratings JOIN user_profiles USING (user_id)
WHERE age IS NOT NULL AND trim(gender, ' ') <> '' AND trim(occupation, ' ') <> ''
    AND trim(zip_code, ' ') <> ''
QUALIFY count(DISTINCT movie_id) OVER (PARTITION BY user_id) >= 20
