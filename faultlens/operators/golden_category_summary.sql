-- Per golden fault category: faults, occurrences, observed stages and the best-ranked fault.
WITH p AS (SELECT failure_type, failure_stage, severity, count(*)::BIGINT AS occurrence_count FROM failures GROUP BY ALL), known AS (SELECT p.*, c.pipeline_stage_override, row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST, p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST) AS n, printf('FAULT_%04d', row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST, p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST)) AS fault_id FROM p JOIN fault_catalog c ON p.failure_type = c.failure_type)
SELECT failure_type AS fault_category, count(*)::BIGINT AS fault_count, sum(occurrence_count)::BIGINT AS total_occurrences,
       coalesce(list(DISTINCT failure_stage ORDER BY failure_stage) FILTER (WHERE failure_stage IS NOT NULL), []::VARCHAR[]) AS stages,
       arg_min(fault_id, n) AS first_fault_id
FROM known GROUP BY failure_type
