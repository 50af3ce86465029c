-- Excerpts, usable excerpts and causes per stored keyword tag.
SELECT keywords, count(*)::BIGINT AS chunk_count,
       count(*) FILTER (WHERE error_chunk IS NOT NULL AND error_chunk <> '')::BIGINT AS usable_count,
       coalesce(list(DISTINCT category ORDER BY category) FILTER (WHERE category IS NOT NULL), []::VARCHAR[]) AS categories
FROM log_chunks GROUP BY keywords
