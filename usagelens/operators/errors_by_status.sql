-- Attributed errors per status code, leaving out errors without one.
SELECT status_code, CAST(sum(count) AS BIGINT) AS count
FROM ({error_breakdown})
WHERE status_code IS NOT NULL
GROUP BY status_code
