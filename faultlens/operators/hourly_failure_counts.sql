-- Distinct failures per whole UTC hour of occurrence, split by stage, with distinct repositories.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1)
SELECT date_trunc('hour', occurred_at)::TIMESTAMP AS window_start,
       (date_trunc('hour', occurred_at) + INTERVAL 1 HOUR)::TIMESTAMP AS window_end,
       count(*)::BIGINT AS failure_count,
       count(*) FILTER (WHERE failure_stage = 'build')::BIGINT AS build_count,
       count(*) FILTER (WHERE failure_stage = 'test')::BIGINT AS test_count,
       count(*) FILTER (WHERE failure_stage = 'deploy')::BIGINT AS deploy_count,
       count(DISTINCT repository)::BIGINT AS repository_count
FROM d
GROUP BY 1, 2
