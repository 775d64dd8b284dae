-- Per tool over attributed tool events: decisions (exactly accept / reject), results
-- (success 1 / 0), rates (1 place, zero denominator as 1) and mean result duration.
WITH t AS (
    SELECT r.*
    FROM ({tool_events}) AS r
    JOIN ({sessions}) AS s ON s.session_id = r.session_id
    JOIN ({clean_employees}) AS e ON e.email = s.user_email
),
g AS (
    SELECT
        tool_name,
        count(*) FILTER (WHERE event_type = 'tool_decision') AS total_decisions,
        count(*) FILTER (WHERE event_type = 'tool_decision' AND decision = 'accept') AS accepted,
        count(*) FILTER (WHERE event_type = 'tool_decision' AND decision = 'reject') AS rejected,
        count(*) FILTER (WHERE event_type = 'tool_result') AS total_results,
        count(*) FILTER (WHERE event_type = 'tool_result' AND success = 1) AS succeeded,
        count(*) FILTER (WHERE event_type = 'tool_result' AND success = 0) AS failed,
        avg(duration_ms) FILTER (WHERE event_type = 'tool_result') AS avg_duration_ms
    FROM t
    GROUP BY tool_name
)
SELECT
    tool_name, total_decisions, accepted, rejected,
    round_even(CAST(accepted AS DOUBLE) / CASE WHEN total_decisions = 0 THEN 1 ELSE total_decisions END * 100 * 10, 0) / 10 AS accept_rate,
    total_results, succeeded, failed,
    round_even(CAST(succeeded AS DOUBLE) / CASE WHEN total_results = 0 THEN 1 ELSE total_results END * 100 * 10, 0) / 10 AS success_rate,
    avg_duration_ms
FROM g
