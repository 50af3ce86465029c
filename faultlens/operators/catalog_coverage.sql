-- For each recipe: the failure rows behind it, its golden faults and its best-ranked fault.
WITH p AS (SELECT failure_type, failure_stage, severity, count(*)::BIGINT AS occurrence_count FROM failures GROUP BY ALL), known AS (SELECT p.*, c.pipeline_stage_override, row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST, p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST) AS n, printf('FAULT_%04d', row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST, p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST)) AS fault_id FROM p JOIN fault_catalog c ON p.failure_type = c.failure_type),
rows_per_type AS (SELECT failure_type, count(*) AS row_count FROM failures GROUP BY failure_type),
faults AS (SELECT failure_type, count(*) AS profile_count, arg_min(fault_id, n) AS best_fault_id FROM known GROUP BY failure_type)
SELECT c.failure_type, coalesce(r.row_count, 0)::BIGINT AS row_count, coalesce(f.profile_count, 0)::BIGINT AS profile_count,
       f.best_fault_id
FROM fault_catalog c
LEFT JOIN rows_per_type r ON r.failure_type = c.failure_type
LEFT JOIN faults f ON f.failure_type = c.failure_type
