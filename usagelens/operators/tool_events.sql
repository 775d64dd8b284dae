-- Stored tool facts: decisions and results in one id space, first arrival per id.
WITH rows AS (
    SELECT
        line_id, position, arrived_at, event_id, "session.id" AS session_id, timestamp, date, hour,
        event_kind AS event_type,
        coalesce(tool_name, 'unknown') AS tool_name,
        CASE WHEN event_kind = 'tool_decision' THEN decision ELSE decision_type END AS decision,
        CASE WHEN event_kind = 'tool_decision' THEN source ELSE decision_source END AS decision_source,
        CASE WHEN event_kind = 'tool_result' AND success IS NOT NULL THEN CAST(success = 'true' AS INTEGER) END AS success,
        CASE WHEN event_kind = 'tool_result' THEN "l.duration_ms" END AS duration_ms,
        CASE WHEN event_kind = 'tool_result' THEN "l.tool_result_size_bytes" END AS result_size_bytes
    FROM ({validated_events})
    WHERE rejection_reason IS NULL AND event_kind IN ('tool_decision', 'tool_result')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, line_id, position) AS arrival
    FROM rows
)
SELECT event_id, session_id, timestamp, date, hour, event_type, tool_name, decision, decision_source,
       success, duration_ms, result_size_bytes
FROM ranked
WHERE arrival = 1
