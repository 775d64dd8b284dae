-- Per date over attributed requests: cache reads, all input tokens, cache hit rate (1 place).
WITH g AS (
    SELECT date, sum(cache_read_tokens) AS cr, sum(input_tokens + cache_read_tokens + cache_creation_tokens) AS all_input
    FROM ({enrich_facts})
    GROUP BY date
)
SELECT date, CAST(cr AS BIGINT) AS total_cache_read, CAST(all_input AS BIGINT) AS total_all_input,
       round_even(CAST(cr AS DOUBLE) / CASE WHEN all_input = 0 THEN 1 ELSE all_input END * 100 * 10, 0) / 10 AS cache_hit_rate
FROM g
