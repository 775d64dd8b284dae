-- The employee dimension: every directory field stripped of white space at both
-- ends (the characters listed in white_space), rows with an empty email dropped,
-- the last row per email by row_id kept, and the level read as a number.
WITH white_space AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
stripped AS (
    SELECT
        row_id,
        trim(coalesce(email, ''), w.chars) AS email,
        trim(coalesce(full_name, ''), w.chars) AS full_name,
        trim(coalesce(practice, ''), w.chars) AS practice,
        trim(coalesce(level, ''), w.chars) AS level,
        trim(coalesce(location, ''), w.chars) AS location
    FROM directory_rows, white_space AS w
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY row_id DESC) AS newest
    FROM stripped
    WHERE email <> ''
)
SELECT
    email,
    full_name,
    practice,
    level,
    location,
    CASE
        WHEN regexp_full_match(ltrim(level, 'L'), '\s*[+-]?[0-9]+(_[0-9]+)*\s*')
        THEN CAST(replace(trim(ltrim(level, 'L')), '_', '') AS INTEGER)
        ELSE 0
    END AS level_numeric
FROM latest
WHERE newest = 1
