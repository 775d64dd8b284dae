-- Lines that are exactly one JSON object after white space at both ends, with the string
-- logStream and the number of object elements of logEvents.
WITH lines AS (
    SELECT line_id, arrived_at, trim(text, w.chars) AS t
    FROM log_lines, (SELECT {white_space} AS chars) AS w
),
batches AS (
    SELECT line_id, arrived_at, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS j
    FROM lines
    WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
)
SELECT
    line_id,
    arrived_at,
    CASE WHEN json_type(j -> '$.logStream') = 'VARCHAR' THEN j ->> '$.logStream' END AS log_stream,
    CAST(CASE WHEN json_type(j -> '$.logEvents') = 'ARRAY'
         THEN len(list_filter(json_extract(j, '$.logEvents[*]'), lambda x: json_type(x) = 'OBJECT')) ELSE 0 END AS INTEGER) AS event_count
FROM batches
