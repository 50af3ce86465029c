-- The ten ids that get and delete requests name most often.
WITH reqs AS (
    SELECT op, TRY_CAST(nullif(regexp_extract(raw_id, '\A[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS BIGINT) AS target_id
    FROM user_changes WHERE op IN ('get', 'delete')
), per_id AS (
    SELECT target_id, count(*)::BIGINT AS request_count,
           count(*) FILTER (WHERE op = 'get')::BIGINT AS get_count,
           count(*) FILTER (WHERE op = 'delete')::BIGINT AS delete_count
    FROM reqs WHERE target_id IS NOT NULL GROUP BY target_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY request_count DESC, target_id ASC)::BIGINT AS request_rank FROM per_id
)
SELECT * FROM ranked WHERE request_rank <= 10
