-- The top-tools mix on the full grid of its practices and tools, missing pairs 0.
WITH mix AS ({tool_mix_top_tools}),
grid AS (
    SELECT p.practice, t.tool_name
    FROM (SELECT DISTINCT practice FROM mix) AS p, (SELECT DISTINCT tool_name FROM mix) AS t
)
SELECT g.practice, g.tool_name, CAST(coalesce(m.cnt, 0) AS BIGINT) AS cnt
FROM grid AS g
LEFT JOIN mix AS m ON m.practice = g.practice AND m.tool_name = g.tool_name
