-- Stored errors per attempt number, numbered in numeric order, the attempt as text.
SELECT CAST(row_number() OVER (ORDER BY attempt) AS INTEGER) AS seq, CAST(attempt AS VARCHAR) AS attempt, n AS count
FROM (SELECT attempt, count(*) AS n FROM ({api_errors}) GROUP BY attempt)
