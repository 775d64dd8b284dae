-- Per owner practice: cost, sessions, users, requests, request-weighted session duration,
-- cost per user (2 places).
WITH f AS (
    SELECT f.*, s.duration_seconds
    FROM ({enrich_facts}) AS f
    JOIN ({sessions}) AS s ON s.session_id = f.session_id
),
g AS (
    SELECT practice, CAST(sum(cost_usd) AS DOUBLE) AS total_cost, count(DISTINCT session_id) AS total_sessions,
           count(DISTINCT user_email) AS active_users, count(*) AS total_requests,
           avg(duration_seconds) AS avg_session_duration
    FROM f
    GROUP BY practice
)
SELECT practice, total_cost, total_sessions, active_users, total_requests, avg_session_duration,
       round_even(total_cost / CASE WHEN active_users = 0 THEN 1 ELSE active_users END * 100, 0) / 100 AS avg_cost_per_user
FROM g
