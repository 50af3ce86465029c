-- Requests per kind and outcome.
WITH start AS (
    SELECT coalesce(max(id) + 1, 1)::BIGINT AS start_id FROM users
), creates AS (
    SELECT seq, name, email,
           CASE WHEN coalesce(name, '') = '' THEN 'name_required'
                WHEN coalesce(email, '') = '' THEN 'email_required'
                WHEN NOT regexp_matches(email, '\A[^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+@[^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@][^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@.]*\.[^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+\z') THEN 'invalid_email'
                ELSE 'created' END AS outcome
    FROM user_changes WHERE op = 'create'
), created AS (
    SELECT seq, name, email, (start_id + row_number() OVER (ORDER BY seq) - 1)::BIGINT AS id
    FROM creates, start WHERE outcome = 'created'
), reqs AS (
    SELECT seq, op, TRY_CAST(nullif(regexp_extract(raw_id, '\A[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS BIGINT) AS target
    FROM user_changes WHERE op IN ('get', 'delete')
), people AS (
    SELECT id, name, email, NULL::BIGINT AS born FROM users
    UNION ALL
    SELECT id, name, email, seq AS born FROM created
), deaths AS (
    SELECT p.id, min(r.seq) AS died
    FROM people p JOIN reqs r ON r.op = 'delete' AND r.target = p.id AND (p.born IS NULL OR r.seq > p.born)
    GROUP BY p.id
), lives AS (
    SELECT p.id, p.name, p.email, p.born, d.died FROM people p LEFT JOIN deaths d ON p.id = d.id
), outcomes AS (
    SELECT c.seq, 'create' AS op, c.outcome, k.id AS user_id,
           CASE WHEN k.id IS NOT NULL THEN c.name END AS name, CASE WHEN k.id IS NOT NULL THEN c.email END AS email
    FROM creates c LEFT JOIN created k ON c.seq = k.seq
    UNION ALL
    SELECT r.seq, r.op,
           CASE WHEN l.id IS NULL THEN 'not_found' WHEN r.op = 'get' THEN 'found' ELSE 'deleted' END,
           l.id, l.name, l.email
    FROM reqs r
    LEFT JOIN lives l
      ON r.target = l.id
     AND (l.born IS NULL OR l.born < r.seq)
     AND ((r.op = 'get' AND (l.died IS NULL OR r.seq < l.died)) OR (r.op = 'delete' AND r.seq = l.died))
)
SELECT op, outcome, count(*)::BIGINT AS change_count FROM outcomes GROUP BY ALL
