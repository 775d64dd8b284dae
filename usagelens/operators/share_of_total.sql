-- Each group's percentage of its breakdown total (unrounded; NULL when the total is 0).
WITH parts AS (
    SELECT 'cost_by_model' AS breakdown, model AS label, total_cost AS value FROM ({model_breakdown})
    UNION ALL SELECT 'cost_by_location', location, total_cost FROM ({geo_distribution})
    UNION ALL SELECT 'errors_by_status', status_code, CAST(count AS DOUBLE) FROM ({errors_by_status})
)
SELECT breakdown, label, value,
       CASE WHEN sum(value) OVER (PARTITION BY breakdown) <> 0 THEN value / sum(value) OVER (PARTITION BY breakdown) * 100 END AS share_pct
FROM parts
