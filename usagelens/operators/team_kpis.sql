-- One row over the practice comparison.
SELECT count(*) AS practice_count, CAST(coalesce(sum(active_users), 0) AS BIGINT) AS total_users,
       CAST(coalesce(sum(total_sessions), 0) AS BIGINT) AS total_sessions, coalesce(sum(total_cost), 0.0) AS total_cost
FROM ({practice_comparison})
