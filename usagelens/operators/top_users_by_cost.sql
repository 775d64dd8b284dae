-- The 20 costliest users, ties to the smaller email.
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, email) AS INTEGER) AS rank, email, full_name, total_cost
FROM ({user_leaderboard})
QUALIFY rank <= 20
