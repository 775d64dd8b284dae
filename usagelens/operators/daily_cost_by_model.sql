-- The rollup summed over practices per date and model.
SELECT date, model, CAST(sum(total_cost) AS DOUBLE) AS cost
FROM ({daily_cost_summary})
GROUP BY date, model
