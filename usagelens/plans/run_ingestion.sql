-- Row counts of the seven stored tables.
SELECT 'api_requests' AS table_name, count(*) AS row_count FROM ({api_requests})
UNION ALL SELECT 'tool_events', count(*) FROM ({tool_events})
UNION ALL SELECT 'user_prompts', count(*) FROM ({user_prompts})
UNION ALL SELECT 'api_errors', count(*) FROM ({api_errors})
UNION ALL SELECT 'employees', count(*) FROM ({clean_employees})
UNION ALL SELECT 'sessions', count(*) FROM ({sessions})
UNION ALL SELECT 'daily_cost_summary', count(*) FROM ({daily_cost_summary})
