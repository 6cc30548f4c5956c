SELECT file_path, regexp_replace(file_path, '^file:', '') AS local_path,
    split_part(local_path, '/', 4) AS folder, split_part(local_path, '/', 5) AS file_name,
    octet_length(file_bytes) AS n_bytes
FROM face_files
WHERE regexp_full_match(local_path, '/data/faces/[^/]+/[^/]+')
