-- First and last stored request date.
SELECT min(date) AS min_date, max(date) AS max_date FROM ({api_requests})
