WITH $valid_users
SELECT row_number() OVER (ORDER BY user_id) - 1 AS row_idx, v AS cells FROM valid_users
