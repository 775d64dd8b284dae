-- The first 100 rejection reasons in arrival order.
SELECT CAST(row_number() OVER (ORDER BY arrived_at, line_id, position) AS INTEGER) AS seq, rejection_reason
FROM ({validated_events})
WHERE rejection_reason IS NOT NULL
QUALIFY seq <= 100
