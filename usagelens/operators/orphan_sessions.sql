-- Sessions whose owner is not exactly an employee email, with their stored fact rows.
WITH facts AS (
    SELECT session_id FROM ({api_requests})
    UNION ALL SELECT session_id FROM ({tool_events})
    UNION ALL SELECT session_id FROM ({user_prompts})
    UNION ALL SELECT session_id FROM ({api_errors})
),
counts AS (SELECT session_id, count(*) AS n FROM facts GROUP BY session_id)
SELECT s.session_id, s.user_email, s.start_time, CAST(coalesce(c.n, 0) AS BIGINT) AS fact_rows
FROM ({sessions}) AS s
LEFT JOIN counts AS c ON c.session_id = s.session_id
WHERE s.user_email NOT IN (SELECT email FROM ({clean_employees}))
