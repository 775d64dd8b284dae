-- Tools with any result by ascending success rate, then name.
SELECT CAST(row_number() OVER (ORDER BY success_rate, tool_name) AS INTEGER) AS seq, tool_name, success_rate
FROM ({tool_usage}) WHERE total_results > 0
