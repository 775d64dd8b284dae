-- The 10 most-decided tools, ties to the smaller name.
SELECT CAST(row_number() OVER (ORDER BY total_decisions DESC, tool_name) AS INTEGER) AS rank, tool_name, total_decisions
FROM ({tool_usage})
QUALIFY rank <= 10
