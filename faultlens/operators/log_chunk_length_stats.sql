-- Excerpt length in code points and lines per labelled cause.
SELECT category, count(*)::BIGINT AS chunk_count,
       min(length(error_chunk))::BIGINT AS min_chars, max(length(error_chunk))::BIGINT AS max_chars,
       avg(length(error_chunk)) AS avg_chars,
       avg(length(error_chunk) - length(replace(error_chunk, chr(10), '')) + 1) AS avg_lines
FROM log_chunks WHERE error_chunk IS NOT NULL GROUP BY category
