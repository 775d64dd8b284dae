-- Per date with any stored request or error: counts and errors / (errors + requests) x 100,
-- rounded half to even at 2 places.
WITH e AS (SELECT date, count(*) AS n FROM ({api_errors}) GROUP BY date),
     r AS (SELECT date, count(*) AS n FROM ({api_requests}) GROUP BY date)
SELECT
    coalesce(e.date, r.date) AS date,
    CAST(coalesce(e.n, 0) AS BIGINT) AS error_count,
    CAST(coalesce(r.n, 0) AS BIGINT) AS request_count,
    round_even(coalesce(e.n, 0) / (coalesce(e.n, 0) + coalesce(r.n, 0)) * 100 * 100, 0) / 100 AS error_rate
FROM e
FULL JOIN r ON e.date = r.date
