-- Every get request answered from the starting snapshot alone.
WITH reqs AS (
    SELECT seq, TRY_CAST(nullif(regexp_extract(raw_id, '\A[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS BIGINT) AS target_id
    FROM user_changes WHERE op = 'get'
)
SELECT r.seq, r.target_id, CASE WHEN u.id IS NULL THEN 'not_found' ELSE 'found' END AS outcome, u.name, u.email
FROM reqs r LEFT JOIN users u ON r.target_id = u.id
