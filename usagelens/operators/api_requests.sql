-- Stored model-request facts: valid api_request events typed with the defaults
-- (model 'unknown', cost floored at 0 and rounded to 6 places, numbers 0), first arrival per id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, line_id, position) AS arrival
    FROM ({validated_events})
    WHERE rejection_reason IS NULL AND event_kind = 'api_request'
)
SELECT
    event_id,
    "session.id" AS session_id,
    timestamp,
    date,
    hour,
    coalesce(model, 'unknown') AS model,
    CAST(greatest(coalesce("d.cost_usd", 0.0), 0.0) AS DECIMAL(18, 6)) AS cost_usd,
    coalesce("l.duration_ms", 0) AS duration_ms,
    coalesce("l.input_tokens", 0) AS input_tokens,
    coalesce("l.output_tokens", 0) AS output_tokens,
    coalesce("l.cache_read_tokens", 0) AS cache_read_tokens,
    coalesce("l.cache_creation_tokens", 0) AS cache_creation_tokens
FROM ranked
WHERE arrival = 1
