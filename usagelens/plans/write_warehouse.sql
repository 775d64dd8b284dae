-- Row counts and date bounds of the seven stored tables (no dates for employees and sessions).
SELECT 'api_requests' AS table_name, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date FROM ({api_requests})
UNION ALL SELECT 'tool_events', count(*), min(date), max(date) FROM ({tool_events})
UNION ALL SELECT 'user_prompts', count(*), min(date), max(date) FROM ({user_prompts})
UNION ALL SELECT 'api_errors', count(*), min(date), max(date) FROM ({api_errors})
UNION ALL SELECT 'employees', count(*), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM ({clean_employees})
UNION ALL SELECT 'sessions', count(*), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM ({sessions})
UNION ALL SELECT 'daily_cost_summary', count(*), min(date), max(date) FROM ({daily_cost_summary})
