-- The daily rollup of attributed requests by date, model and practice.
SELECT date, model, practice, CAST(sum(cost_usd) AS DECIMAL(28, 6)) AS total_cost, count(*) AS total_requests,
       CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens, CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
       CAST(sum(cache_read_tokens) AS BIGINT) AS total_cache_read, CAST(sum(cache_creation_tokens) AS BIGINT) AS total_cache_create,
       CAST(sum(duration_ms) AS DOUBLE) / count(*) AS avg_duration_ms
FROM ({enrich_facts})
GROUP BY date, model, practice
