-- The golden list next to the one of the failures that had arrived by the end of March 2026.
WITH editions AS (
    SELECT 'new' AS edition, failure_type, failure_stage, severity FROM failures
    UNION ALL
    SELECT 'old', failure_type, failure_stage, severity FROM failures WHERE ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), counted AS (
    SELECT edition, failure_type, failure_stage, severity, count(*) AS occurrence_count
    FROM editions SEMI JOIN fault_catalog USING (failure_type)
    GROUP BY ALL
), known AS (
    SELECT *, row_number() OVER (
        PARTITION BY edition ORDER BY occurrence_count DESC, failure_type, failure_stage NULLS FIRST, severity NULLS FIRST
    ) AS n
    FROM counted
), kept AS (
    SELECT chunk_id, coalesce(keywords, '') AS keywords, error_chunk
    FROM log_chunks WHERE error_chunk <> '' ORDER BY chunk_id LIMIT 200
), per_key AS (
    SELECT substring(arg_max(error_chunk, chunk_id), 1, 300) AS sample, min(chunk_id) AS first_chunk_id FROM kept GROUP BY keywords
), pool AS (
    SELECT row_number() OVER (ORDER BY first_chunk_id) - 1 AS slot, sample FROM per_key
), faults AS (
    SELECT known.*, printf('FAULT_%04d', n) AS fault_id, coalesce(sample, '') AS sample
    FROM known LEFT JOIN pool ON slot = (n - 1) % (SELECT greatest(count(*), 1) FROM pool)
)
SELECT a.fault_id, a.failure_type AS fault_category, a.failure_stage AS pipeline_stage, a.severity, a.occurrence_count,
    b.fault_id AS old_fault_id, b.occurrence_count AS old_occurrence_count,
    CASE WHEN b.fault_id IS NULL THEN 'added' WHEN a.fault_id <> b.fault_id THEN 'renumbered' ELSE 'kept' END AS change,
    coalesce(a.sample <> b.sample, false) AS sample_changed
FROM (FROM faults WHERE edition = 'new') a
LEFT JOIN (FROM faults WHERE edition = 'old') b
    ON a.failure_type = b.failure_type AND a.failure_stage IS NOT DISTINCT FROM b.failure_stage AND a.severity IS NOT DISTINCT FROM b.severity
