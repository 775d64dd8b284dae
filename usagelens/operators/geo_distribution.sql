-- Per owner location: distinct users and sessions, cost.
SELECT location, count(DISTINCT user_email) AS users, count(DISTINCT session_id) AS sessions,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost
FROM ({enrich_facts})
GROUP BY location
