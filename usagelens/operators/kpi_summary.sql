-- Headline KPIs per saved filter set, each measure honoring its own filters.
WITH req AS (
    SELECT f.filter_id, count(*) AS n, CAST(sum(r.cost_usd) AS DOUBLE) AS total_cost,
           count(DISTINCT r.session_id) AS total_sessions, count(DISTINCT r.user_email) AS active_users,
           CAST(sum(r.duration_ms) AS DOUBLE) / count(*) AS avg_latency_ms
    FROM ({enrich_facts}) AS r, report_filters AS f
    WHERE (f.date_from IS NULL OR r.date >= f.date_from) AND (f.date_to IS NULL OR r.date <= f.date_to)
      AND (f.practices IS NULL OR len(f.practices) = 0 OR list_contains(f.practices, r.practice))
      AND (f.levels IS NULL OR len(f.levels) = 0 OR list_contains(f.levels, r.level))
      AND (f.models IS NULL OR len(f.models) = 0 OR list_contains(f.models, r.model))
    GROUP BY f.filter_id
),
err AS (
    SELECT f.filter_id, count(*) AS n
    FROM ({api_errors}) AS r, report_filters AS f
    WHERE (f.date_from IS NULL OR r.date >= f.date_from) AND (f.date_to IS NULL OR r.date <= f.date_to)
    GROUP BY f.filter_id
),
ses AS (
    SELECT f.filter_id, avg(s.duration_seconds) AS d
    FROM ({sessions}) AS s
    JOIN ({clean_employees}) AS e ON e.email = s.user_email, report_filters AS f
    WHERE (f.date_from IS NULL OR s.start_time >= CAST(f.date_from AS TIMESTAMP))
      AND (f.date_to IS NULL OR s.start_time < CAST(f.date_to AS TIMESTAMP) + INTERVAL 86399 SECOND)
      AND (f.practices IS NULL OR len(f.practices) = 0 OR list_contains(f.practices, e.practice))
    GROUP BY f.filter_id
)
SELECT
    f.filter_id,
    coalesce(req.total_cost, 0.0) AS total_cost,
    CAST(coalesce(req.n, 0) AS BIGINT) AS total_requests,
    CAST(coalesce(req.total_sessions, 0) AS BIGINT) AS total_sessions,
    CAST(coalesce(req.active_users, 0) AS BIGINT) AS active_users,
    coalesce(req.avg_latency_ms, 0.0) AS avg_latency_ms,
    CASE WHEN coalesce(err.n, 0) + coalesce(req.n, 0) = 0 THEN 0.0
         ELSE round_even(CAST(coalesce(err.n, 0) AS DOUBLE) / (coalesce(err.n, 0) + coalesce(req.n, 0)) * 100 * 100, 0) / 100 END AS error_rate,
    CAST(coalesce(err.n, 0) AS BIGINT) AS total_errors,
    coalesce(round_even(ses.d * 10, 0) / 10, 0.0) AS avg_session_duration
FROM report_filters AS f
LEFT JOIN req ON req.filter_id = f.filter_id
LEFT JOIN err ON err.filter_id = f.filter_id
LEFT JOIN ses ON ses.filter_id = f.filter_id
