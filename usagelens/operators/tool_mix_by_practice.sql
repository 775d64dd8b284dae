-- Attributed tool decisions per owner practice and tool.
SELECT e.practice, r.tool_name, count(*) AS cnt
FROM ({tool_events}) AS r
JOIN ({sessions}) AS s ON s.session_id = r.session_id
JOIN ({clean_employees}) AS e ON e.email = s.user_email
WHERE r.event_type = 'tool_decision'
GROUP BY ALL
