-- Per model over attributed requests: count, cost, mean cost and latency, token totals.
SELECT
    model,
    count(*) AS request_count,
    CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
    CAST(sum(cost_usd) AS DOUBLE) / count(*) AS avg_cost,
    CAST(sum(duration_ms) AS DOUBLE) / count(*) AS avg_duration_ms,
    CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens,
    CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
    CAST(sum(cache_read_tokens) AS BIGINT) AS total_cache_read,
    CAST(sum(cache_creation_tokens) AS BIGINT) AS total_cache_create
FROM ({enrich_facts})
GROUP BY model
