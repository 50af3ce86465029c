-- One row per failure_id (earliest copy) with the UTC day of occurrence.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank,
           count(*) OVER (PARTITION BY failure_id) AS delivery_count
    FROM failures
)
SELECT failure_id, run_id, repository, occurred_at, ingested_at, failure_type, failure_stage, severity, cpu_usage_pct, memory_usage_mb, ci_tool, language, error_message, CAST(occurred_at AS DATE) AS day FROM ranked WHERE copy_rank = 1
