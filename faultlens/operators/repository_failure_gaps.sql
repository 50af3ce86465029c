-- Mean and longest time between consecutive failures of each repository.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1),
g AS (
    SELECT repository,
           (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER (PARTITION BY repository ORDER BY occurred_at))) / 1000000.0 AS gap
    FROM d
)
SELECT repository, count(*)::BIGINT AS failure_count, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM g GROUP BY repository
