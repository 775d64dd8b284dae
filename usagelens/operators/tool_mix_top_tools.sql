-- Practice-by-tool decision counts for the overall 8 most-decided tools (ties to the smaller name).
WITH top AS (
    SELECT tool_name FROM ({tool_usage})
    QUALIFY row_number() OVER (ORDER BY total_decisions DESC, tool_name) <= 8
)
SELECT m.practice, m.tool_name, m.cnt
FROM ({tool_mix_by_practice}) AS m
WHERE m.tool_name IN (SELECT tool_name FROM top)
