-- Distinct stored models in code-point order, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY model) AS INTEGER) AS seq, model
FROM (SELECT DISTINCT model FROM ({api_requests}))
