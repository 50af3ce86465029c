-- Ranked failure profiles per (failure_type, failure_stage, severity), every delivered row counted.
WITH p AS (
    SELECT failure_type, failure_stage, severity,
           count(*)::BIGINT AS occurrence_count,
           avg(cpu_usage_pct) AS avg_cpu,
           avg(memory_usage_mb) AS avg_memory,
           coalesce(list(DISTINCT ci_tool ORDER BY ci_tool) FILTER (WHERE ci_tool IS NOT NULL), []::VARCHAR[]) AS ci_tools,
           coalesce(list(DISTINCT language ORDER BY language) FILTER (WHERE language IS NOT NULL), []::VARCHAR[]) AS languages
    FROM failures
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (ORDER BY occurrence_count DESC, failure_type ASC NULLS FIRST,
                          failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST)::BIGINT AS profile_rank
FROM p
