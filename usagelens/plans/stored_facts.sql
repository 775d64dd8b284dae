-- Every stored fact row with its table, id, session and time.
SELECT 'api_requests' AS fact_table, event_id, session_id, timestamp FROM ({api_requests})
UNION ALL SELECT 'tool_events', event_id, session_id, timestamp FROM ({tool_events})
UNION ALL SELECT 'user_prompts', event_id, session_id, timestamp FROM ({user_prompts})
UNION ALL SELECT 'api_errors', event_id, session_id, timestamp FROM ({api_errors})
