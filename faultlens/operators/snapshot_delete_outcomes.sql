-- Delete requests alone against the starting snapshot: the first delete of a user succeeds.
WITH reqs AS (
    SELECT seq, TRY_CAST(nullif(regexp_extract(raw_id, '\A[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS BIGINT) AS target_id
    FROM user_changes WHERE op = 'delete'
), firsts AS (
    SELECT r.target_id, min(r.seq) AS seq FROM reqs r JOIN users u ON r.target_id = u.id GROUP BY r.target_id
)
SELECT r.seq, r.target_id, CASE WHEN f.seq IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS outcome
FROM reqs r LEFT JOIN firsts f ON r.seq = f.seq
