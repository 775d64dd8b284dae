-- One row over the model breakdown; latency is the plain mean of the model means.
SELECT coalesce(sum(total_cost), 0.0) AS total_cost, CAST(coalesce(sum(request_count), 0) AS BIGINT) AS total_requests,
       count(*) AS model_count, avg(avg_duration_ms) AS avg_latency_ms
FROM ({model_breakdown})
