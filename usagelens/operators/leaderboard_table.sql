-- The displayed top-30 leaderboard without emails, cost to cents (half to even).
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, email) AS INTEGER) AS rank, full_name, practice, level, location,
       round_even(total_cost * 100, 0) / 100 AS total_cost, total_sessions, total_requests, avg_cost_per_session
FROM ({user_leaderboard})
QUALIFY rank <= 30
