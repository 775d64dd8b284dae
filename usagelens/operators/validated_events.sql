-- Every decoded event (each log line that is exactly one JSON object, each object element of
-- its logEvents, each message that is exactly one JSON object) with its kind, its first
-- validation failure, its event time, the attributes and resource values the stored tables
-- are built from, and those numeric attributes read by the lenient number rule
-- ("d.<name>" as double, "l.<name>" truncated to a 64-bit integer).
WITH white_space AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(32) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(32) || chr(32) || chr(32) || chr(32) || chr(12288) AS chars
),
lines AS (
    SELECT line_id, arrived_at, trim(text, w.chars) AS t
    FROM log_lines, white_space AS w
),
batches AS (
    SELECT line_id, arrived_at, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS j
    FROM lines
    WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
elements AS (
    SELECT line_id, arrived_at, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS position
    FROM (
        SELECT line_id, arrived_at,
            CASE WHEN json_type(j -> '$.logEvents') = 'ARRAY' THEN json_extract(j, '$.logEvents[*]') END AS arr
        FROM batches
    )
),
events AS (
    SELECT
        line_id,
        arrived_at,
        CAST(position AS INTEGER) AS position,
        CASE json_type(e -> '$.id')
            WHEN 'VARCHAR' THEN e ->> '$.id'
            WHEN 'NULL' THEN ''
            ELSE coalesce(CAST(e -> '$.id' AS VARCHAR), '')
        END AS event_id,
        CASE WHEN json_type(e -> '$.message') = 'VARCHAR' THEN trim(e ->> '$.message', w.chars) END AS mt
    FROM elements, white_space AS w
    WHERE json_type(e) = 'OBJECT'
),
messages AS (
    SELECT line_id, arrived_at, position, event_id, CASE WHEN json_valid(mt) THEN CAST(mt AS JSON) END AS m
    FROM events
    WHERE CASE WHEN json_valid(mt) THEN json_type(mt) = 'OBJECT' ELSE false END
),
decoded AS (
    SELECT
        line_id,
        arrived_at,
        position,
        event_id,
        CASE json_type(m -> '$.body')
            WHEN 'VARCHAR' THEN m ->> '$.body'
            WHEN 'NULL' THEN ''
            ELSE coalesce(CAST(m -> '$.body' AS VARCHAR), '')
        END AS body,
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."user.email"') WHEN 'VARCHAR' THEN m ->> '$.attributes."user.email"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."user.email"' AS VARCHAR) END END AS "user.email",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."session.id"') WHEN 'VARCHAR' THEN m ->> '$.attributes."session.id"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."session.id"' AS VARCHAR) END END AS "session.id",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."event.timestamp"') WHEN 'VARCHAR' THEN m ->> '$.attributes."event.timestamp"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."event.timestamp"' AS VARCHAR) END END AS "event.timestamp",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."terminal.type"') WHEN 'VARCHAR' THEN m ->> '$.attributes."terminal.type"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."terminal.type"' AS VARCHAR) END END AS "terminal.type",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."organization.id"') WHEN 'VARCHAR' THEN m ->> '$.attributes."organization.id"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."organization.id"' AS VARCHAR) END END AS "organization.id",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."model"') WHEN 'VARCHAR' THEN m ->> '$.attributes."model"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."model"' AS VARCHAR) END END AS "model",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."cost_usd"') WHEN 'VARCHAR' THEN m ->> '$.attributes."cost_usd"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."cost_usd"' AS VARCHAR) END END AS "cost_usd",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."duration_ms"') WHEN 'VARCHAR' THEN m ->> '$.attributes."duration_ms"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."duration_ms"' AS VARCHAR) END END AS "duration_ms",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."input_tokens"') WHEN 'VARCHAR' THEN m ->> '$.attributes."input_tokens"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."input_tokens"' AS VARCHAR) END END AS "input_tokens",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."output_tokens"') WHEN 'VARCHAR' THEN m ->> '$.attributes."output_tokens"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."output_tokens"' AS VARCHAR) END END AS "output_tokens",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."cache_read_tokens"') WHEN 'VARCHAR' THEN m ->> '$.attributes."cache_read_tokens"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."cache_read_tokens"' AS VARCHAR) END END AS "cache_read_tokens",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."cache_creation_tokens"') WHEN 'VARCHAR' THEN m ->> '$.attributes."cache_creation_tokens"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."cache_creation_tokens"' AS VARCHAR) END END AS "cache_creation_tokens",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."tool_name"') WHEN 'VARCHAR' THEN m ->> '$.attributes."tool_name"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."tool_name"' AS VARCHAR) END END AS "tool_name",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."decision"') WHEN 'VARCHAR' THEN m ->> '$.attributes."decision"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."decision"' AS VARCHAR) END END AS "decision",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."source"') WHEN 'VARCHAR' THEN m ->> '$.attributes."source"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."source"' AS VARCHAR) END END AS "source",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."success"') WHEN 'VARCHAR' THEN m ->> '$.attributes."success"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."success"' AS VARCHAR) END END AS "success",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."tool_result_size_bytes"') WHEN 'VARCHAR' THEN m ->> '$.attributes."tool_result_size_bytes"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."tool_result_size_bytes"' AS VARCHAR) END END AS "tool_result_size_bytes",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."decision_type"') WHEN 'VARCHAR' THEN m ->> '$.attributes."decision_type"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."decision_type"' AS VARCHAR) END END AS "decision_type",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."decision_source"') WHEN 'VARCHAR' THEN m ->> '$.attributes."decision_source"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."decision_source"' AS VARCHAR) END END AS "decision_source",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."prompt_length"') WHEN 'VARCHAR' THEN m ->> '$.attributes."prompt_length"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."prompt_length"' AS VARCHAR) END END AS "prompt_length",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."error"') WHEN 'VARCHAR' THEN m ->> '$.attributes."error"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."error"' AS VARCHAR) END END AS "error",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."status_code"') WHEN 'VARCHAR' THEN m ->> '$.attributes."status_code"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."status_code"' AS VARCHAR) END END AS "status_code",
        CASE WHEN json_type(m -> '$.attributes') = 'OBJECT' THEN CASE json_type(m -> '$.attributes."attempt"') WHEN 'VARCHAR' THEN m ->> '$.attributes."attempt"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.attributes."attempt"' AS VARCHAR) END END AS "attempt",
        CASE WHEN json_type(m -> '$.resource') = 'OBJECT' THEN CASE json_type(m -> '$.resource."os.type"') WHEN 'VARCHAR' THEN m ->> '$.resource."os.type"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.resource."os.type"' AS VARCHAR) END END AS "r.os.type",
        CASE WHEN json_type(m -> '$.resource') = 'OBJECT' THEN CASE json_type(m -> '$.resource."host.arch"') WHEN 'VARCHAR' THEN m ->> '$.resource."host.arch"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.resource."host.arch"' AS VARCHAR) END END AS "r.host.arch",
        CASE WHEN json_type(m -> '$.resource') = 'OBJECT' THEN CASE json_type(m -> '$.resource."os.version"') WHEN 'VARCHAR' THEN m ->> '$.resource."os.version"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.resource."os.version"' AS VARCHAR) END END AS "r.os.version",
        CASE WHEN json_type(m -> '$.resource') = 'OBJECT' THEN CASE json_type(m -> '$.resource."service.version"') WHEN 'VARCHAR' THEN m ->> '$.resource."service.version"' WHEN 'NULL' THEN NULL ELSE CAST(m -> '$.resource."service.version"' AS VARCHAR) END END AS "r.service.version"
    FROM messages
),
numbers AS (
    SELECT
        decoded.*,
        CASE WHEN regexp_full_match(trim("cost_usd", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("cost_usd", w.chars), '_', '') AS DOUBLE) END AS "raw.cost_usd",
        CASE WHEN regexp_full_match(trim("duration_ms", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("duration_ms", w.chars), '_', '') AS DOUBLE) END AS "raw.duration_ms",
        CASE WHEN regexp_full_match(trim("input_tokens", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("input_tokens", w.chars), '_', '') AS DOUBLE) END AS "raw.input_tokens",
        CASE WHEN regexp_full_match(trim("output_tokens", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("output_tokens", w.chars), '_', '') AS DOUBLE) END AS "raw.output_tokens",
        CASE WHEN regexp_full_match(trim("cache_read_tokens", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("cache_read_tokens", w.chars), '_', '') AS DOUBLE) END AS "raw.cache_read_tokens",
        CASE WHEN regexp_full_match(trim("cache_creation_tokens", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("cache_creation_tokens", w.chars), '_', '') AS DOUBLE) END AS "raw.cache_creation_tokens",
        CASE WHEN regexp_full_match(trim("tool_result_size_bytes", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("tool_result_size_bytes", w.chars), '_', '') AS DOUBLE) END AS "raw.tool_result_size_bytes",
        CASE WHEN regexp_full_match(trim("prompt_length", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("prompt_length", w.chars), '_', '') AS DOUBLE) END AS "raw.prompt_length",
        CASE WHEN regexp_full_match(trim("attempt", w.chars), '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?') THEN TRY_CAST(replace(trim("attempt", w.chars), '_', '') AS DOUBLE) END AS "raw.attempt"
    FROM decoded, white_space AS w
),
finite AS (
    SELECT
        numbers.*,
        CASE WHEN isfinite("raw.cost_usd") THEN "raw.cost_usd" END AS "d.cost_usd",
        CASE WHEN isfinite("raw.duration_ms") THEN "raw.duration_ms" END AS "d.duration_ms",
        CASE WHEN isfinite("raw.input_tokens") THEN "raw.input_tokens" END AS "d.input_tokens",
        CASE WHEN isfinite("raw.output_tokens") THEN "raw.output_tokens" END AS "d.output_tokens",
        CASE WHEN isfinite("raw.cache_read_tokens") THEN "raw.cache_read_tokens" END AS "d.cache_read_tokens",
        CASE WHEN isfinite("raw.cache_creation_tokens") THEN "raw.cache_creation_tokens" END AS "d.cache_creation_tokens",
        CASE WHEN isfinite("raw.tool_result_size_bytes") THEN "raw.tool_result_size_bytes" END AS "d.tool_result_size_bytes",
        CASE WHEN isfinite("raw.prompt_length") THEN "raw.prompt_length" END AS "d.prompt_length",
        CASE WHEN isfinite("raw.attempt") THEN "raw.attempt" END AS "d.attempt"
    FROM numbers
),
typed AS (
    SELECT
        finite.*,
        CASE WHEN "d.cost_usd" >= -9223372036854775808.0 AND "d.cost_usd" < 9223372036854775808.0 THEN CAST(trunc("d.cost_usd") AS BIGINT) END AS "l.cost_usd",
        CASE WHEN "d.duration_ms" >= -9223372036854775808.0 AND "d.duration_ms" < 9223372036854775808.0 THEN CAST(trunc("d.duration_ms") AS BIGINT) END AS "l.duration_ms",
        CASE WHEN "d.input_tokens" >= -9223372036854775808.0 AND "d.input_tokens" < 9223372036854775808.0 THEN CAST(trunc("d.input_tokens") AS BIGINT) END AS "l.input_tokens",
        CASE WHEN "d.output_tokens" >= -9223372036854775808.0 AND "d.output_tokens" < 9223372036854775808.0 THEN CAST(trunc("d.output_tokens") AS BIGINT) END AS "l.output_tokens",
        CASE WHEN "d.cache_read_tokens" >= -9223372036854775808.0 AND "d.cache_read_tokens" < 9223372036854775808.0 THEN CAST(trunc("d.cache_read_tokens") AS BIGINT) END AS "l.cache_read_tokens",
        CASE WHEN "d.cache_creation_tokens" >= -9223372036854775808.0 AND "d.cache_creation_tokens" < 9223372036854775808.0 THEN CAST(trunc("d.cache_creation_tokens") AS BIGINT) END AS "l.cache_creation_tokens",
        CASE WHEN "d.tool_result_size_bytes" >= -9223372036854775808.0 AND "d.tool_result_size_bytes" < 9223372036854775808.0 THEN CAST(trunc("d.tool_result_size_bytes") AS BIGINT) END AS "l.tool_result_size_bytes",
        CASE WHEN "d.prompt_length" >= -9223372036854775808.0 AND "d.prompt_length" < 9223372036854775808.0 THEN CAST(trunc("d.prompt_length") AS BIGINT) END AS "l.prompt_length",
        CASE WHEN "d.attempt" >= -9223372036854775808.0 AND "d.attempt" < 9223372036854775808.0 THEN CAST(trunc("d.attempt") AS BIGINT) END AS "l.attempt",
        coalesce(regexp_full_match("event.timestamp", '([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})'), false) AS shaped
    FROM finite
),
timed AS (
    SELECT
        typed.*,
        CASE WHEN shaped THEN try_strptime(substr("event.timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') END AS local_time,
        CASE WHEN shaped THEN regexp_extract("event.timestamp", '([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})', 8) END AS fraction,
        CASE WHEN shaped THEN regexp_extract("event.timestamp", '([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})', 9) END AS zone
    FROM typed
),
instants AS (
    SELECT
        timed.*,
        local_time IS NOT NULL AS valid,
        local_time
            + to_microseconds(CASE WHEN fraction = '' THEN 0 ELSE CAST(rpad(substr(fraction, 1, 6), 6, '0') AS BIGINT) END)
            - to_minutes(CASE WHEN zone = 'Z' THEN 0
                ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(zone, 2, 2) AS BIGINT) * 60 + CAST(substr(zone, 5, 2) AS BIGINT)) END) AS ts
    FROM timed
),
kinds AS (
    SELECT
        instants.*,
        CASE body
            WHEN 'devassist.api_request' THEN 'api_request'
            WHEN 'devassist.tool_decision' THEN 'tool_decision'
            WHEN 'devassist.tool_result' THEN 'tool_result'
            WHEN 'devassist.user_prompt' THEN 'user_prompt'
            WHEN 'devassist.api_error' THEN 'api_error'
        END AS event_kind
    FROM instants
)
SELECT
    kinds.*,
    CASE WHEN valid THEN ts END AS timestamp,
    CASE WHEN valid THEN CAST(substr("event.timestamp", 1, 10) AS DATE) END AS date,
    CASE WHEN valid THEN CAST(substr("event.timestamp", 12, 2) AS INTEGER) END AS hour,
    CASE
        WHEN event_kind IS NULL THEN 'Unknown event type: ' || body
        WHEN "user.email" IS NULL OR "user.email" = '' THEN 'Missing user.email in event ' || event_id
        WHEN "session.id" IS NULL OR "session.id" = '' THEN 'Missing session.id in event ' || event_id
        WHEN NOT valid THEN 'Unparseable timestamp ''' || coalesce("event.timestamp", '') || ''' in event ' || event_id
    END AS rejection_reason
FROM kinds
