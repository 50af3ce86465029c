-- Exact nearest-rank median and 95th percentile of CPU and memory per failure type.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1),
cpu AS (
    SELECT failure_type, cpu_usage_pct AS v,
           row_number() OVER (PARTITION BY failure_type ORDER BY cpu_usage_pct) AS pos,
           count(*) OVER (PARTITION BY failure_type) AS n
    FROM d WHERE cpu_usage_pct IS NOT NULL
), mem AS (
    SELECT failure_type, memory_usage_mb AS v,
           row_number() OVER (PARTITION BY failure_type ORDER BY memory_usage_mb) AS pos,
           count(*) OVER (PARTITION BY failure_type) AS n
    FROM d WHERE memory_usage_mb IS NOT NULL
), cpu_q AS (
    SELECT failure_type, max(n)::BIGINT AS cpu_n,
           max(v) FILTER (WHERE pos = ceil(0.5 * n)) AS cpu_p50,
           max(v) FILTER (WHERE pos = ceil(0.95 * n)) AS cpu_p95
    FROM cpu GROUP BY failure_type
), mem_q AS (
    SELECT failure_type, max(n)::BIGINT AS memory_n,
           max(v) FILTER (WHERE pos = ceil(0.5 * n)) AS memory_p50,
           max(v) FILTER (WHERE pos = ceil(0.95 * n)) AS memory_p95
    FROM mem GROUP BY failure_type
), types AS (
    SELECT DISTINCT failure_type FROM d
)
SELECT t.failure_type, coalesce(c.cpu_n, 0)::BIGINT AS cpu_n, c.cpu_p50, c.cpu_p95,
       coalesce(m.memory_n, 0)::BIGINT AS memory_n, m.memory_p50, m.memory_p95
FROM types t
LEFT JOIN cpu_q c ON t.failure_type IS NOT DISTINCT FROM c.failure_type
LEFT JOIN mem_q m ON t.failure_type IS NOT DISTINCT FROM m.failure_type
