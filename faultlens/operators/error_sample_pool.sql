-- The first 200 usable excerpts by chunk_id, one sample per keyword tag (last text, first position).
WITH kept AS (
    SELECT chunk_id, coalesce(keywords, '') AS keywords, error_chunk
    FROM log_chunks
    WHERE error_chunk IS NOT NULL AND error_chunk <> ''
    ORDER BY chunk_id
    LIMIT 200
), per_key AS (
    SELECT keywords,
           substring(arg_max(error_chunk, chunk_id), 1, 300) AS sample,
           min(chunk_id)::BIGINT AS first_chunk_id
    FROM kept
    GROUP BY keywords
)
SELECT (row_number() OVER (ORDER BY first_chunk_id) - 1)::BIGINT AS slot, keywords, sample, first_chunk_id
FROM per_key
