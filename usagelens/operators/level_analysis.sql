-- Per owner level text and number: cost, users, sessions, requests, cost per user (2 places).
WITH g AS (
    SELECT level, level_numeric, CAST(sum(cost_usd) AS DOUBLE) AS total_cost, count(DISTINCT user_email) AS active_users,
           count(DISTINCT session_id) AS total_sessions, count(*) AS total_requests
    FROM ({enrich_facts})
    GROUP BY level, level_numeric
)
SELECT *, round_even(total_cost / CASE WHEN active_users = 0 THEN 1 ELSE active_users END * 100, 0) / 100 AS avg_cost_per_user
FROM g
