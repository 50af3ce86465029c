-- Non-empty excerpt texts held by two or more rows, with their ids.
SELECT error_chunk, count(*)::BIGINT AS copy_count, list(chunk_id ORDER BY chunk_id) AS chunk_ids
FROM log_chunks
WHERE error_chunk IS NOT NULL AND error_chunk <> ''
GROUP BY error_chunk HAVING count(*) >= 2
