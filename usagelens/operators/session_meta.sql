-- Owner, time and client attributes of every valid event, before deduplication.
SELECT line_id, position, "session.id" AS session_id, "user.email" AS user_email, timestamp,
       "terminal.type" AS terminal_type, "organization.id" AS organization_id, "r.os.type" AS os_type,
       "r.host.arch" AS host_arch, "r.os.version" AS os_version, "r.service.version" AS service_version
FROM ({validated_events})
WHERE rejection_reason IS NULL
