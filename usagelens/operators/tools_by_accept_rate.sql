-- Tools with any decision by ascending accept rate, then name.
SELECT CAST(row_number() OVER (ORDER BY accept_rate, tool_name) AS INTEGER) AS seq, tool_name, accept_rate
FROM ({tool_usage}) WHERE total_decisions > 0
