-- Failure rows that the golden job cannot use or that carry impossible values, with the reasons.
WITH checked AS (
    SELECT f.failure_id, f.ingested_at,
           [r FOR r IN [
               CASE WHEN f.failure_type IS NULL OR c.failure_type IS NULL THEN 'unknown_type' END,
               CASE WHEN f.failure_stage IS NULL OR f.failure_stage NOT IN ('build', 'test', 'deploy') THEN 'bad_stage' END,
               CASE WHEN f.severity IS NULL OR f.severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') THEN 'bad_severity' END,
               CASE WHEN f.cpu_usage_pct < 0 OR f.memory_usage_mb < 0 THEN 'negative_usage' END
           ] IF r IS NOT NULL] AS reasons
    FROM failures f LEFT JOIN fault_catalog c ON f.failure_type = c.failure_type
)
SELECT failure_id, ingested_at::TIMESTAMP AS ingested_at, list_sort(reasons) AS reasons
FROM checked WHERE len(reasons) > 0
