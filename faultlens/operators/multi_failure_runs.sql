-- Pipeline runs with two or more distinct failures, their types and time span.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1)
SELECT run_id, min(repository) AS repository, count(*)::BIGINT AS failure_count,
       coalesce(list(DISTINCT failure_type ORDER BY failure_type) FILTER (WHERE failure_type IS NOT NULL), []::VARCHAR[]) AS failure_types,
       min(occurred_at)::TIMESTAMP AS first_at, max(occurred_at)::TIMESTAMP AS last_at
FROM d GROUP BY run_id HAVING count(*) >= 2
