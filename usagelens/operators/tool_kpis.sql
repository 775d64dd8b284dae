-- One row over the tool table with pooled, unrounded accept and success percentages.
SELECT CAST(coalesce(sum(total_decisions), 0) AS BIGINT) AS total_decisions,
       CAST(coalesce(sum(total_results), 0) AS BIGINT) AS total_results,
       CAST(coalesce(sum(accepted), 0) AS DOUBLE) / greatest(coalesce(sum(total_decisions), 0), 1) * 100 AS accept_rate,
       CAST(coalesce(sum(succeeded), 0) AS DOUBLE) / greatest(coalesce(sum(total_results), 0), 1) * 100 AS success_rate
FROM ({tool_usage})
