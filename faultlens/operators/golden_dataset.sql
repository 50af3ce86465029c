-- Catalogued profiles numbered in profile order, each with its recipe and a round-robin pool sample.
WITH p AS (
    SELECT failure_type, failure_stage, severity, count(*)::BIGINT AS occurrence_count
    FROM failures
    GROUP BY ALL
), known AS (
    SELECT p.*, c.target_files, c.mutation_prompt,
           row_number() OVER (ORDER BY p.occurrence_count DESC, p.failure_type ASC NULLS FIRST,
                              p.failure_stage ASC NULLS FIRST, p.severity ASC NULLS FIRST) AS n
    FROM p JOIN fault_catalog c ON p.failure_type = c.failure_type
), kept AS (
    SELECT chunk_id, coalesce(keywords, '') AS keywords, error_chunk
    FROM log_chunks
    WHERE error_chunk IS NOT NULL AND error_chunk <> ''
    ORDER BY chunk_id
    LIMIT 200
), per_key AS (
    SELECT keywords, substring(arg_max(error_chunk, chunk_id), 1, 300) AS sample, min(chunk_id) AS first_chunk_id
    FROM kept
    GROUP BY keywords
), pool AS (
    SELECT row_number() OVER (ORDER BY first_chunk_id) - 1 AS slot, sample FROM per_key
), pool_size AS (
    SELECT count(*) AS size FROM pool
)
SELECT printf('FAULT_%04d', k.n) AS fault_id,
       k.failure_type AS fault_category,
       k.failure_stage AS pipeline_stage,
       k.severity,
       k.occurrence_count,
       k.target_files,
       k.mutation_prompt,
       coalesce(pool.sample, '') AS original_error_sample,
       'kaggle+logchunks' AS source_dataset
FROM known k
CROSS JOIN pool_size s
LEFT JOIN pool ON s.size > 0 AND pool.slot = (k.n - 1) % s.size
