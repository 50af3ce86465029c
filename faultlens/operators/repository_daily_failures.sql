-- Distinct failures per repository and UTC day, with runs, severe failures and mean CPU.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1)
SELECT repository, CAST(occurred_at AS DATE) AS day, count(*)::BIGINT AS failure_count,
       count(DISTINCT run_id)::BIGINT AS run_count,
       count(*) FILTER (WHERE severity IN ('HIGH', 'CRITICAL'))::BIGINT AS high_count,
       avg(cpu_usage_pct) AS avg_cpu
FROM d GROUP BY ALL
