-- Per model over attributed requests: token means, cache hit rate (1 place) and
-- output/input ratio (2 places), a zero denominator counting as 1, rounded half to even.
WITH g AS (
    SELECT model, count(*) AS n, sum(input_tokens) AS i, sum(output_tokens) AS o,
           sum(cache_read_tokens) AS cr, sum(cache_creation_tokens) AS cc,
           sum(input_tokens + cache_read_tokens + cache_creation_tokens) AS all_input
    FROM ({enrich_facts})
    GROUP BY model
)
SELECT
    model,
    i / n AS avg_input,
    o / n AS avg_output,
    cr / n AS avg_cache_read,
    cc / n AS avg_cache_create,
    CAST(cr AS BIGINT) AS total_cache_read,
    CAST(all_input AS BIGINT) AS total_all_input,
    round_even(CAST(cr AS DOUBLE) / CASE WHEN all_input = 0 THEN 1 ELSE all_input END * 100 * 10, 0) / 10 AS cache_hit_rate,
    round_even((o / n) / CASE WHEN i / n = 0 THEN 1 ELSE i / n END * 100, 0) / 100 AS output_input_ratio
FROM g
