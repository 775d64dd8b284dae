-- Per user with directory details: cost, sessions, requests, cost per session (4 places).
WITH g AS (
    SELECT user_email AS email, full_name, practice, level, location, CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
           count(DISTINCT session_id) AS total_sessions, count(*) AS total_requests
    FROM ({enrich_facts})
    GROUP BY ALL
)
SELECT *, round_even(total_cost / CASE WHEN total_sessions = 0 THEN 1 ELSE total_sessions END * 10000, 0) / 10000 AS avg_cost_per_session
FROM g
