-- Every log excerpt with a non-empty text, unchanged.
SELECT chunk_id, language, keywords, error_chunk, category
FROM log_chunks
WHERE error_chunk IS NOT NULL AND error_chunk <> ''
