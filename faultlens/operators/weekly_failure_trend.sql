-- Distinct failures per Monday-based UTC week and type, next to the same type's previous week.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1),
w AS (
    SELECT CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, failure_type, count(*)::BIGINT AS failure_count
    FROM d GROUP BY ALL
)
SELECT cur.week_start, cur.failure_type, cur.failure_count, coalesce(prev.failure_count, 0)::BIGINT AS prev_week_count
FROM w cur
LEFT JOIN w prev
  ON prev.week_start = cur.week_start - INTERVAL 7 DAY
 AND prev.failure_type IS NOT DISTINCT FROM cur.failure_type
