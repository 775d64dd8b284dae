-- One-row run report: events parsed, loaded and rejected, employees, sessions, rollup rows.
SELECT
    (SELECT count(*) FROM ({validated_events})) AS total_events_parsed,
    (SELECT count(*) FROM ({validated_events}) WHERE rejection_reason IS NULL) AS events_loaded,
    (SELECT count(*) FROM ({validated_events}) WHERE rejection_reason IS NOT NULL) AS events_rejected,
    (SELECT count(*) FROM ({read_employees}) AS r, (SELECT {white_space} AS chars) AS w WHERE trim(r.email, w.chars) <> '') AS employees_loaded,
    (SELECT count(*) FROM ({sessions})) AS sessions_created,
    (SELECT count(*) FROM ({daily_cost_summary})) AS daily_summary_rows
