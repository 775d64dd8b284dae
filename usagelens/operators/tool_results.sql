-- Typed rows of every valid tool_result event, before deduplication.
SELECT line_id, position, event_id, "session.id" AS session_id, timestamp, date, hour,
       coalesce(tool_name, 'unknown') AS tool_name, decision_type AS decision, decision_source,
       CASE WHEN success IS NOT NULL THEN CAST(success = 'true' AS INTEGER) END AS success,
       "l.duration_ms" AS duration_ms, "l.tool_result_size_bytes" AS result_size_bytes
FROM ({validated_events})
WHERE rejection_reason IS NULL AND event_kind = 'tool_result'
