-- Per model of attributed errors: error count, all stored requests of the model, and
-- count / (count + requests) x 100 to 2 places (NULL without requests).
WITH e AS (SELECT model, CAST(sum(count) AS BIGINT) AS count FROM ({error_breakdown}) GROUP BY model),
     r AS (SELECT model, count(*) AS requests FROM ({api_requests}) GROUP BY model)
SELECT e.model, e.count, r.requests,
       CASE WHEN r.requests IS NOT NULL THEN round_even(CAST(e.count AS DOUBLE) / (e.count + r.requests) * 100 * 100, 0) / 100 END AS error_rate
FROM e
LEFT JOIN r ON r.model = e.model
