-- Each decoded event holding event.timestamp: the raw text, whether it is a valid ISO time
-- with Z or an offset, the UTC instant, and the written date and hour.
SELECT line_id, position, "event.timestamp" AS raw, valid, timestamp, date, hour
FROM ({validated_events})
WHERE "event.timestamp" IS NOT NULL
