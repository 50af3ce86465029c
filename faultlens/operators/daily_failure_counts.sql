-- Distinct failures per UTC day of occurrence and failure type, with the critical ones.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1)
SELECT CAST(occurred_at AS DATE) AS day, failure_type,
       count(*)::BIGINT AS failure_count,
       count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS critical_count
FROM d
GROUP BY ALL
