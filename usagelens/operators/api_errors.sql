-- Stored model-error facts: valid api_error events typed with the defaults, first arrival per id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, line_id, position) AS arrival
    FROM ({validated_events})
    WHERE rejection_reason IS NULL AND event_kind = 'api_error'
)
SELECT
    event_id,
    "session.id" AS session_id,
    timestamp,
    date,
    hour,
    coalesce(model, 'unknown') AS model,
    coalesce(error, 'unknown error') AS error_message,
    status_code,
    coalesce("l.duration_ms", 0) AS duration_ms,
    coalesce("l.attempt", 1) AS attempt
FROM ranked
WHERE arrival = 1
