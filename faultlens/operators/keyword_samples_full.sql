-- One sample per keyword tag over all usable excerpts: last text, first and last position, count.
SELECT coalesce(keywords, '') AS keywords,
       substring(arg_max(error_chunk, chunk_id), 1, 300) AS sample,
       min(chunk_id)::BIGINT AS first_chunk_id, max(chunk_id)::BIGINT AS last_chunk_id, count(*)::BIGINT AS chunk_count
FROM log_chunks
WHERE error_chunk IS NOT NULL AND error_chunk <> ''
GROUP BY 1
