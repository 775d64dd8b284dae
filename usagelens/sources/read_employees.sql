-- Directory rows bound by header name; a missing cell becomes the empty string.
SELECT
    row_id,
    coalesce(email, '') AS email,
    coalesce(full_name, '') AS full_name,
    coalesce(practice, '') AS practice,
    coalesce(level, '') AS level,
    coalesce(location, '') AS location
FROM directory_rows
