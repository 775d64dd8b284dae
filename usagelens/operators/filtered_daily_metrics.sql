-- Daily metrics per saved filter set: requests honor date, practice, level and model;
-- attributed errors honor date, practice and level.
WITH req AS (
    SELECT f.filter_id, r.*
    FROM ({enrich_facts}) AS r, report_filters AS f
    WHERE (f.date_from IS NULL OR r.date >= f.date_from) AND (f.date_to IS NULL OR r.date <= f.date_to)
      AND (f.practices IS NULL OR len(f.practices) = 0 OR list_contains(f.practices, r.practice))
      AND (f.levels IS NULL OR len(f.levels) = 0 OR list_contains(f.levels, r.level))
      AND (f.models IS NULL OR len(f.models) = 0 OR list_contains(f.models, r.model))
),
err AS (
    SELECT f.filter_id, r.date, count(*) AS n
    FROM ({api_errors}) AS r
    JOIN ({sessions}) AS s ON s.session_id = r.session_id
    JOIN ({clean_employees}) AS e ON e.email = s.user_email,
    report_filters AS f
    WHERE (f.date_from IS NULL OR r.date >= f.date_from) AND (f.date_to IS NULL OR r.date <= f.date_to)
      AND (f.practices IS NULL OR len(f.practices) = 0 OR list_contains(f.practices, e.practice))
      AND (f.levels IS NULL OR len(f.levels) = 0 OR list_contains(f.levels, e.level))
    GROUP BY f.filter_id, r.date
),
g AS (
    SELECT filter_id, date, CAST(sum(cost_usd) AS DOUBLE) AS total_cost, count(*) AS total_requests,
           CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens, CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
           count(DISTINCT user_email) AS active_users, count(DISTINCT session_id) AS sessions
    FROM req
    GROUP BY filter_id, date
)
SELECT g.*, CAST(coalesce(err.n, 0) AS BIGINT) AS total_errors
FROM g
LEFT JOIN err ON err.filter_id = g.filter_id AND err.date = g.date
