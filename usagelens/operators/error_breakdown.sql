-- Attributed errors by message, status code (NULL is a group) and model.
SELECT r.error_message, r.status_code, r.model, count(*) AS count
FROM ({api_errors}) AS r
JOIN ({sessions}) AS s ON s.session_id = r.session_id
JOIN ({clean_employees}) AS e ON e.email = s.user_email
GROUP BY ALL
