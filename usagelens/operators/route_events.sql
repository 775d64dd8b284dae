-- Valid events with the fact table of their kind.
SELECT line_id, position, event_id,
       CASE event_kind WHEN 'api_request' THEN 'api_requests' WHEN 'user_prompt' THEN 'user_prompts'
                       WHEN 'api_error' THEN 'api_errors' ELSE 'tool_events' END AS target_table
FROM ({validated_events})
WHERE rejection_reason IS NULL
