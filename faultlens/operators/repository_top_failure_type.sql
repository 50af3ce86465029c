-- The most frequent non-null failure type per repository (ties to the smallest type).
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1),
per_type AS (
    SELECT repository, failure_type, count(*) AS type_count FROM d WHERE failure_type IS NOT NULL GROUP BY ALL
), best AS (
    SELECT repository, failure_type, type_count,
           row_number() OVER (PARTITION BY repository ORDER BY type_count DESC, failure_type ASC) AS r
    FROM per_type
), totals AS (
    SELECT repository, count(*) AS repository_failures FROM d GROUP BY repository
)
SELECT b.repository, b.failure_type, b.type_count::BIGINT AS type_count, t.repository_failures::BIGINT AS repository_failures
FROM best b JOIN totals t ON b.repository = t.repository
WHERE b.r = 1
