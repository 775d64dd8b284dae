-- Attributed requests: each stored request joined to its session and that session's employee.
SELECT r.*, s.user_email, e.full_name, e.practice, e.level, e.level_numeric, e.location
FROM ({api_requests}) AS r
JOIN ({sessions}) AS s ON s.session_id = r.session_id
JOIN ({clean_employees}) AS e ON e.email = s.user_email
