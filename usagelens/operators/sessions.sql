-- One row per session of valid events: bounds over all its events (repeats included), exact
-- duration, stored prompts as turns, owner and client attributes from its earliest event.
WITH meta AS (
    SELECT *, "session.id" AS session_id
    FROM ({validated_events})
    WHERE rejection_reason IS NULL
),
first_event AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, arrived_at, line_id, position) AS rn
    FROM meta
),
bounds AS (
    SELECT session_id, min(timestamp) AS start_time, max(timestamp) AS end_time
    FROM meta
    GROUP BY session_id
),
turns AS (
    SELECT session_id, count(*) AS num_turns
    FROM ({user_prompts})
    GROUP BY session_id
)
SELECT
    b.session_id,
    f."user.email" AS user_email,
    b.start_time,
    b.end_time,
    (epoch_us(b.end_time) - epoch_us(b.start_time)) / 1000000.0 AS duration_seconds,
    CAST(coalesce(t.num_turns, 0) AS BIGINT) AS num_turns,
    f."terminal.type" AS terminal_type,
    f."r.os.type" AS os_type,
    f."r.host.arch" AS host_arch,
    f."r.os.version" AS os_version,
    f."r.service.version" AS service_version,
    f."organization.id" AS organization_id
FROM bounds AS b
JOIN first_event AS f ON f.session_id = b.session_id AND f.rn = 1
LEFT JOIN turns AS t ON t.session_id = b.session_id
