-- Excerpts, usable excerpts and distinct texts per (cause, language) pair.
SELECT category, language, count(*)::BIGINT AS chunk_count,
       count(*) FILTER (WHERE error_chunk IS NOT NULL AND error_chunk <> '')::BIGINT AS usable_count,
       count(DISTINCT error_chunk) FILTER (WHERE error_chunk IS NOT NULL AND error_chunk <> '')::BIGINT AS distinct_texts
FROM log_chunks GROUP BY ALL
