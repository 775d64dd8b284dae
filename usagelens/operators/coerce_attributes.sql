-- One row per decoded event and numeric attribute present, typed by the lenient number rule.
WITH v AS ({validated_events})
SELECT line_id, position, 'cost_usd' AS attribute, "cost_usd" AS raw, "d.cost_usd" AS as_double, "l.cost_usd" AS as_long FROM v WHERE "cost_usd" IS NOT NULL
UNION ALL
SELECT line_id, position, 'duration_ms' AS attribute, "duration_ms" AS raw, "d.duration_ms" AS as_double, "l.duration_ms" AS as_long FROM v WHERE "duration_ms" IS NOT NULL
UNION ALL
SELECT line_id, position, 'input_tokens' AS attribute, "input_tokens" AS raw, "d.input_tokens" AS as_double, "l.input_tokens" AS as_long FROM v WHERE "input_tokens" IS NOT NULL
UNION ALL
SELECT line_id, position, 'output_tokens' AS attribute, "output_tokens" AS raw, "d.output_tokens" AS as_double, "l.output_tokens" AS as_long FROM v WHERE "output_tokens" IS NOT NULL
UNION ALL
SELECT line_id, position, 'cache_read_tokens' AS attribute, "cache_read_tokens" AS raw, "d.cache_read_tokens" AS as_double, "l.cache_read_tokens" AS as_long FROM v WHERE "cache_read_tokens" IS NOT NULL
UNION ALL
SELECT line_id, position, 'cache_creation_tokens' AS attribute, "cache_creation_tokens" AS raw, "d.cache_creation_tokens" AS as_double, "l.cache_creation_tokens" AS as_long FROM v WHERE "cache_creation_tokens" IS NOT NULL
UNION ALL
SELECT line_id, position, 'tool_result_size_bytes' AS attribute, "tool_result_size_bytes" AS raw, "d.tool_result_size_bytes" AS as_double, "l.tool_result_size_bytes" AS as_long FROM v WHERE "tool_result_size_bytes" IS NOT NULL
UNION ALL
SELECT line_id, position, 'prompt_length' AS attribute, "prompt_length" AS raw, "d.prompt_length" AS as_double, "l.prompt_length" AS as_long FROM v WHERE "prompt_length" IS NOT NULL
UNION ALL
SELECT line_id, position, 'attempt' AS attribute, "attempt" AS raw, "d.attempt" AS as_double, "l.attempt" AS as_long FROM v WHERE "attempt" IS NOT NULL
