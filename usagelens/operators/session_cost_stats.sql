-- Per session with attributed requests: owner, practice, first request date, cost,
-- and the whole session's duration and turns.
SELECT f.session_id, f.user_email, f.practice, min(f.date) AS start_date, CAST(sum(f.cost_usd) AS DOUBLE) AS total_cost,
       s.duration_seconds, s.num_turns
FROM ({enrich_facts}) AS f
JOIN ({sessions}) AS s ON s.session_id = f.session_id
GROUP BY f.session_id, f.user_email, f.practice, s.duration_seconds, s.num_turns
