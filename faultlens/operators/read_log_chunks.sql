-- Every log excerpt row with its five declared columns.
SELECT chunk_id, language, keywords, error_chunk, category FROM log_chunks
