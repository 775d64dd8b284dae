-- Distinct dates of stored requests and errors.
SELECT date FROM ({api_requests}) UNION SELECT date FROM ({api_errors})
