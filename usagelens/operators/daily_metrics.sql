-- Per date with attributed requests: cost, requests, tokens, distinct users and sessions,
-- and attributed errors of that date.
WITH errors AS (
    SELECT r.date, count(*) AS n
    FROM ({api_errors}) AS r
    JOIN ({sessions}) AS s ON s.session_id = r.session_id
    JOIN ({clean_employees}) AS e ON e.email = s.user_email
    GROUP BY r.date
),
requests AS (
    SELECT
        date,
        CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
        count(*) AS total_requests,
        CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens,
        CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
        count(DISTINCT user_email) AS active_users,
        count(DISTINCT session_id) AS sessions
    FROM ({enrich_facts})
    GROUP BY date
)
SELECT q.*, CAST(coalesce(e.n, 0) AS BIGINT) AS total_errors
FROM requests AS q
LEFT JOIN errors AS e ON e.date = q.date
