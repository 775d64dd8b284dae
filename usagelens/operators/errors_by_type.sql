-- Attributed errors per message, with the first 50 characters as a short label.
SELECT error_message, CAST(sum(count) AS BIGINT) AS count, substr(error_message, 1, 50) AS error_short
FROM ({error_breakdown})
GROUP BY error_message
