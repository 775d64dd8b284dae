-- Valid events per body value, before deduplication.
SELECT body, count(*) AS event_count FROM ({validated_events}) WHERE rejection_reason IS NULL GROUP BY body
