-- Attributed requests by weekday (0 is Sunday) and written hour.
SELECT CAST(dayofweek(date) AS INTEGER) AS day_of_week, hour, count(*) AS event_count
FROM ({enrich_facts})
GROUP BY ALL
