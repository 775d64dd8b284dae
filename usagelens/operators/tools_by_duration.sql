-- Tools with a known mean duration, slowest first, then name.
SELECT CAST(row_number() OVER (ORDER BY avg_duration_ms DESC, tool_name) AS INTEGER) AS seq, tool_name, avg_duration_ms
FROM ({tool_usage}) WHERE avg_duration_ms IS NOT NULL
