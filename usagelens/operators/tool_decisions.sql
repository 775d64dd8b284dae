-- Typed rows of every valid tool_decision event, before deduplication.
SELECT line_id, position, event_id, "session.id" AS session_id, timestamp, date, hour,
       coalesce(tool_name, 'unknown') AS tool_name, decision, source AS decision_source,
       CAST(NULL AS INTEGER) AS success, CAST(NULL AS BIGINT) AS duration_ms, CAST(NULL AS BIGINT) AS result_size_bytes
FROM ({validated_events})
WHERE rejection_reason IS NULL AND event_kind = 'tool_decision'
