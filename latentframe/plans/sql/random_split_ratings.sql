SELECT line_no, user_id, movie_id, rating, CASE
    WHEN ('0x' || left(md5('123:' || line_no), 8))::BIGINT / 2 ** 32 < 0.6 THEN 'train'
    ELSE 'test'
END AS split
FROM ratings
