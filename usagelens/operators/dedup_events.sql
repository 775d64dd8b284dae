-- The first arrival of each id within each fact table.
WITH routed AS ({route_events}),
arrived AS (
    SELECT r.*, v.arrived_at
    FROM routed AS r
    JOIN ({validated_events}) AS v ON v.line_id = r.line_id AND v.position = r.position
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target_table, event_id ORDER BY arrived_at, line_id, position) AS rn
    FROM arrived
)
SELECT target_table, event_id, line_id, position FROM ranked WHERE rn = 1
