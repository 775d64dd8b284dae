-- The tool table with the mean duration rounded half to even to whole milliseconds.
SELECT tool_name, total_decisions, accepted, rejected, accept_rate, total_results, succeeded, failed, success_rate,
       round_even(avg_duration_ms, 0) AS avg_duration_ms
FROM ({tool_usage})
