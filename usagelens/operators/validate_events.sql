-- Each decoded event with its kind and first validation failure (NULL when valid).
SELECT line_id, position, event_id, body, event_kind, rejection_reason
FROM ({validated_events})
