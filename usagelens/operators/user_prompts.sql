-- Stored prompt facts: valid user_prompt events with their length only, first arrival per id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, line_id, position) AS arrival
    FROM ({validated_events})
    WHERE rejection_reason IS NULL AND event_kind = 'user_prompt'
)
SELECT event_id, "session.id" AS session_id, timestamp, date, hour, coalesce("l.prompt_length", 0) AS prompt_length
FROM ranked
WHERE arrival = 1
