-- How many faults the golden list holds and how many failure rows they cover.
WITH p AS (SELECT failure_type, failure_stage, severity, count(*)::BIGINT AS occurrence_count FROM failures GROUP BY ALL), known AS (SELECT p.*, c.pipeline_stage_override, row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST, p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST) AS n, printf('FAULT_%04d', row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST, p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST)) AS fault_id FROM p JOIN fault_catalog c ON p.failure_type = c.failure_type)
SELECT count(*)::BIGINT AS fault_count, coalesce(sum(occurrence_count), 0)::BIGINT AS total_occurrences FROM known
