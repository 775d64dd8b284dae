-- The practice table as displayed: cost to cents and duration to whole seconds (half to even).
SELECT practice, round_even(total_cost * 100, 0) / 100 AS total_cost, total_sessions, active_users, total_requests,
       round_even(avg_session_duration, 0) AS avg_session_duration, avg_cost_per_user
FROM ({practice_comparison})
